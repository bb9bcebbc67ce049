import pytest

from orderlake.functions.csv_cells import split_cells
from orderlake.session import default_partitions, overriding
from orderlake.sources.csv_records import (
    pin_split_size,
    with_line_locations,
    parse_csv_content,
)
from orderlake.sources.csv_splits import MAX_AMBIGUOUS_LINES
from orderlake.sources.exports import Exports
from tests.builders import make_df, write_csv
from tests.comparison import assert_rows_equal
from tests.test_plans import get_query_plan


def read_with_line_counter(spark, path):
    """Return the parsed CSV content and an accumulator that counts the lines scanned."""
    line_counter = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            line_counter.add(len(batch))
            yield batch

    pin_split_size(spark)
    lines_df = with_line_locations(spark.read.text(str(path), lineSep="\n"))
    return (
        parse_csv_content(lines_df.mapInArrow(count_lines, lines_df.schema)),
        line_counter,
    )


@pytest.mark.parametrize("batch_lines", ["10000", "7"])
def test_files_are_scanned_twice_even_if_splits_begin_inside_quotes(
    spark, tmp_path, batch_lines
):
    # Synthetic records cover duplicates, blank lines, inch marks, embedded newlines and a truncated final record.
    complete_records = [
        b'a,"b\nc"',
        *[b"1,plain", b"", b'2,"one\ntwo\n\nfour",x', b'3,12"', b'4,"x\ny","z\nw"']
        * 30,
    ]
    write_csv(tmp_path / "a.csv", [*complete_records, b'5,"cut'])
    line_count = (tmp_path / "a.csv").read_bytes().count(b"\n")
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "201",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
    }
    with overriding(spark, spark_conf):
        content, line_counter = read_with_line_counter(spark, tmp_path)
        assert_rows_equal(
            content.records.drop("file_name"), list(enumerate(complete_records))
        )
        assert_rows_equal(
            content.broken.drop("file_name"),
            [(len(complete_records), line_count - 1, b'5,"cut', "unclosed_quote")],
        )
    assert line_counter.value == 2 * line_count


def test_cell_spanning_multiple_splits_is_not_truncated(spark, tmp_path):
    long_record = b'1,"' + b"line\n" * 7 * MAX_AMBIGUOUS_LINES + b'end"'
    complete_records = [b"a,b", long_record, *[b'2,"x\ny"', b"3,z"] * 200]
    write_csv(tmp_path / "a.csv", complete_records)
    with overriding(
        spark, {"spark.sql.files.maxPartitionBytes": str(10 * MAX_AMBIGUOUS_LINES)}
    ):
        content, _ = read_with_line_counter(spark, tmp_path)
        assert_rows_equal(
            content.records.drop("file_name"), list(enumerate(complete_records))
        )
        assert content.broken.isEmpty()


@pytest.mark.parametrize("complete", [[], [b""], [b"a,b"]])
def test_file_without_data_returns_at_most_its_header(folder, tmp_path, complete):
    write_csv(tmp_path / "a.csv", complete)
    assert_rows_equal(
        Exports(folder).records().drop("file_name"), list(enumerate(complete))
    )


def test_unquoted_record_is_split_on_commas(spark):
    expected_cells = {
        b"": [""],
        b",a,,": ["", "a", "", ""],
        b"\xe9 ,\\": ["é ", "\\"],
        b'"a,b",': ["a,b", ""],
        None: None,
    }
    df = make_df(
        spark, [(record,) for record in expected_cells], "record binary"
    ).repartition(1)
    df = df.select("record", split_cells("record"))
    assert dict(df.collect()) == expected_cells
    assert "split(" in get_query_plan(df)


def test_listing_many_export_directories_uses_one_task_per_core(
    spark, tmp_path, folder
):
    for day in range(default_partitions(spark) + 40):
        write_csv(tmp_path / f"day{day}" / "orders.csv", [b"Type"])
    spark_context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    spark_context.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        Exports(folder)._scan()
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == default_partitions(spark)
