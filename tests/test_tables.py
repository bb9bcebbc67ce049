import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderlake.operators.refine import to_silver_rows
from orderlake.plans.silver_upkeep import compact_silver, recent_sales
from orderlake.session import overriding
from orderlake.sources.generations import Generations
from orderlake.sources.location import Location
from orderlake.sources.ranged import RangedTable
from orderlake.sources.versions import VersionedTable
from tests.builders import date_at, make_df, line
from tests.comparison import assert_rows_equal, collect_rows

NAME_AMOUNT_SCHEMA = "name string, amount int"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def inject_failure(df):
    return df.withColumn("amount", F.raise_error("disk on fire").cast("int"))


def list_data_files(location) -> set[Path]:
    return set(Path(location.uri).glob("year=*/*/*/*.parquet"))


def append(lake, *lines):
    lake.silver.append(to_silver_rows(make_df(lake.spark, lines)))


def test_failed_replace_leaves_table_unchanged(spark, folder):
    table = VersionedTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, [("a", 1)], NAME_AMOUNT_SCHEMA))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            inject_failure(
                make_df(spark, [("b", 2)], NAME_AMOUNT_SCHEMA).repartition(2)
            )
        )
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(make_df(spark, [], NAME_AMOUNT_SCHEMA))
    assert_rows_equal(table.read(), [])
    assert_rows_equal(snapshot_df, [("a", 1)])


def test_upserts_write_only_changes_and_compact_at_threshold(spark, folder):
    table = VersionedTable(folder, ["name"], fold_after=3)
    expected = {}
    for changes in (
        {"a": 1, None: 1},
        {"b": 2},
        {None: 3, "b": None},
        {"a": 4},
        {"c": 5},
    ):
        version = table.upsert(make_df(spark, changes.items(), NAME_AMOUNT_SCHEMA))
        expected |= changes
        assert_rows_equal(table.read_version(version), list(changes.items()))
        assert_rows_equal(table.read(), list(expected.items()))
        assert len(table.versions.current()) <= 3


def test_writer_removes_only_its_own_superseded_versions(spark, folder, tmp_path):
    df = make_df(spark, [("a", 1)], NAME_AMOUNT_SCHEMA)
    previous_run_version = VersionedTable(folder).replace(df)
    table = VersionedTable(folder, ["name"], retention_seconds=0)
    table.replace(df)
    table.upsert(df)
    retained = [previous_run_version, table.replace(df), table.upsert(df)]
    assert sorted(path.name for path in tmp_path.glob("_version-*")) == [
        f"_version-{v.name}" for v in retained
    ]


def test_only_unreferenced_versions_are_listed_as_superseded(spark, lake):
    df = make_df(spark, [("a", 1)], NAME_AMOUNT_SCHEMA)
    table = lake.report("nested/table", ["name"])
    old_versions = [table.replace(df), table.upsert(df)]
    lake.gold("single").replace(df)
    assert list(lake.superseded()) == []
    table.replace(df)
    table.upsert(df)
    paths = (
        get_location(v).uri
        for v in old_versions
        for get_location in (table.versions.marker, table.versions.folder)
    )
    assert list(lake.superseded()) == list(paths)


def test_direct_parquet_read_returns_current_rows_or_raises(spark, lake):
    table = lake.gold("customer_sales", ["name"])
    path = f"{lake.root.uri}/gold/customer_sales"
    table.replace(make_df(spark, [("a", 1), ("gone", 1)], NAME_AMOUNT_SCHEMA))
    table.replace(make_df(spark, [("a", 2), ("b", 2)], NAME_AMOUNT_SCHEMA))
    lake.gold("customer_sales", ["name"]).upsert(
        make_df(spark, [("b", 3)], NAME_AMOUNT_SCHEMA)
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            inject_failure(
                make_df(spark, [("c", 4)], NAME_AMOUNT_SCHEMA).repartition(2)
            )
        )
    for read in (spark.read.parquet, pq.read_table):
        assert_rows_equal(read(path), [("a", 2), ("b", 3)])
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.root.uri)
    assert sum("_retired-" in uri for uri in lake.superseded()) == 1


def test_serve_recovers_from_interruption_between_renames(spark, lake, monkeypatch):
    table = lake.gold("orders")
    original_move_to = Location.move_to
    table.replace(make_df(spark, [("a", 1)], NAME_AMOUNT_SCHEMA))

    def interrupt_move_to_served_path(self, target):
        if target.uri == table.served.path.uri:
            raise KeyboardInterrupt
        original_move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", interrupt_move_to_served_path)
        table.replace(make_df(spark, [("b", 2)], NAME_AMOUNT_SCHEMA))
    assert not table.served.path.exists()
    assert_rows_equal(spark.read.parquet(lake.gold("orders").serve()), [("b", 2)])


def test_serving_does_not_overwrite_unmanaged_directory(spark, lake):
    (lake.root / "gold/orders/notes.txt").mark()
    with pytest.raises(FileExistsError):
        lake.gold("orders").replace(make_df(spark, [("a", 1)], NAME_AMOUNT_SCHEMA))
    assert (lake.root / "gold/orders").names() == ["notes.txt"]


def test_upsert_reads_and_compacts_only_affected_ranges(spark, folder):
    schema = "id bigint, amount int"
    table = RangedTable(folder, schema, "id", ids_per_range=10, fold_after=3)
    expected = dict.fromkeys(range(-5, 30), 0)
    table.replace(make_df(spark, expected.items(), schema))
    unaffected_files = {
        file for file in table.read().inputFiles() if "id_range=2/" not in file
    }
    for changes in ({21: 1, 22: 1}, {}, {21: 2}, {22: 3}):
        batch_df = make_df(spark, changes.items(), schema)
        assert all(
            "id_range=2/" in file for file in table.read_around(batch_df).inputFiles()
        )
        table.upsert(batch_df)
        expected |= changes
        assert_rows_equal(table.read(), list(expected.items()))
    assert len(set(table.read().inputFiles()) - unaffected_files) == 2
    assert [Path(path).name for path in table.generations.superseded()] == [
        "id_range=2"
    ] * 3


def test_append_ignores_orphan_files_from_crashed_write(lake):
    append(lake, line("e1"))
    root = Path(lake.silver.root.uri)
    shutil.copytree(
        root / "year=2024", root / "_temporary/0/task_2024_0001_m_000000/year=2023"
    )
    append(lake, line("e2"))
    assert_rows_equal(lake.silver.read().select("event_id"), [("e1",), ("e2",)])


def test_only_skewed_day_partition_is_written_by_multiple_tasks(spark, lake):
    order_date_expr = (
        "date '2024-01-01' + int(if(id % 3 = 0, 0, 1 + id % 20)) AS order_date"
    )
    lines_df = spark.range(60_000, numPartitions=12).selectExpr(
        "md5(string(id)) AS event_id", order_date_expr
    )
    with overriding(
        spark,
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k",
            SHUFFLE_PARTITIONS_KEY: "200",
        },
    ):
        lake.silver.append(to_silver_rows(lines_df))
    files_per_day = dict(collect_rows(lake.silver.files().groupBy("day").count()))
    assert files_per_day.pop(1) > 2
    assert set(files_per_day.values()) == {1}


def test_compaction_merges_files_and_preserves_rows(spark, lake):
    append(
        lake, line("e1"), line("e2", order_date=None), line("e3", order_date=date_at(1))
    )
    append(lake, line("e4"), line(None, order_date=None))
    rows = collect_rows(lake.silver.read())
    original_files = list_data_files(lake.silver.root)
    snapshot_df = lake.silver.read()

    assert_rows_equal(
        compact_silver(lake),
        [(2024, 1, 7, 2, 1), (2024, 1, 8, 1, 1), (None, None, None, 2, 1)],
    )
    assert_rows_equal(lake.silver.read(), rows)
    assert_rows_equal(snapshot_df, rows)
    assert spark.read.parquet(lake.silver.root.uri).count() == len(rows)
    assert list_data_files(lake.silver.root) == original_files
    assert_rows_equal(
        compact_silver(lake),
        [(2024, 1, 7, 1, 1), (2024, 1, 8, 1, 1), (None, None, None, 1, 1)],
    )


def test_compacted_table_supports_further_appends_and_compactions(lake):
    for i in range(3):
        lake.silver.append_missing(
            to_silver_rows(make_df(lake.spark, [line("e0"), line(f"e{i + 1}")]))
        )
        assert lake.silver.read().count() == i + 2
        lake.silver.compact()
    assert_rows_equal(
        lake.silver.read([date_at(0), date_at(1)]).select("event_id"),
        [("e0",), ("e1",), ("e2",), ("e3",)],
    )
    assert len(lake.silver.read().inputFiles()) == 1


def test_read_uses_two_scans_and_no_superseded_files(lake):
    for i in range(11):
        append(lake, line(f"e{i}", order_date=date_at(i % 2)))
        if i % 4 == 1:
            lake.silver.compact()
    assert (
        lake.silver.read()._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        == 2
    )
    for path in (Path(uri.removeprefix("file:")) for uri in list(lake.superseded())):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert len(list(Path(lake.silver.root.uri).rglob("*.parquet"))) == 3
    assert_rows_equal(
        lake.silver.read().select("event_id"), [(f"e{i}",) for i in range(11)]
    )


def test_compaction_preserves_externally_written_files(spark, lake):
    append(lake, line("e1"))
    external_df = to_silver_rows(make_df(spark, [line("e2")]))
    external_df.write.mode("append").partitionBy("year", "month", "day").parquet(
        lake.silver.root.uri
    )
    lake.silver.compact()
    assert_rows_equal(lake.silver.read().select("event_id"), [("e1",), ("e2",)])
    assert len(list(lake.superseded())) == 1


def test_compaction_and_reads_handle_empty_directories(lake):
    assert_rows_equal(compact_silver(lake), [])
    append(lake, line("e1"), line("e2", order_date=date_at(40)))
    append(lake, line("e3"))
    lake.silver.compact()
    assert_rows_equal(recent_sales(lake), [(date_at(40), None, 1, 20.0, 10.0)])


def test_interrupted_compaction_leaves_table_unchanged_and_can_be_retried(
    lake, monkeypatch
):
    append(lake, line("e1"))
    append(lake, line("e2"))

    original_mark = Location.mark

    def interrupt_commit(self):
        if "_commits" in self.uri:
            raise KeyboardInterrupt
        return original_mark(self)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "mark", interrupt_commit)
        lake.silver.compact()
    assert (lake.silver.read().count(), lake.silver.files().count()) == (2, 2)
    lake.silver.compact()
    assert (lake.silver.read().count(), lake.silver.files().count()) == (2, 1)


def test_compaction_preserves_concurrent_writes(spark, lake, monkeypatch):
    append(lake, line("e1"))
    original_write = Generations.write
    concurrent_writes = [
        lambda: lake.silver._write(
            to_silver_rows(make_df(spark, [line("begun before")])), epoch=1
        ),
        lambda: append(lake, line("begun meanwhile")),
    ]
    monkeypatch.setattr(
        Generations,
        "write",
        lambda *args: (original_write(*args), concurrent_writes.pop(0)()),
    )
    with pytest.raises(RuntimeError, match="landed during compaction"):
        lake.silver.compact()
    lake.silver.compact()
    assert_rows_equal(
        lake.silver.read().select("event_id"),
        [("e1",), ("begun before",), ("begun meanwhile",)],
    )


def test_large_partition_is_compacted_into_multiple_files(lake):
    for batch in range(6):
        append(lake, *(line(f"e{batch}-{i}") for i in range(20)))
    total_bytes = lake.silver.files().agg(F.sum("length")).first()[0]
    lake.silver.compact(target_bytes=int(total_bytes / 2.5))
    assert 1 < lake.silver.files().count() <= 3
    assert (
        lake.silver.read().select("event_id").distinct().count()
        == lake.silver.read().count()
        == 120
    )


def test_recent_sales_reads_only_partitions_in_date_range(lake):
    assert recent_sales(lake).count() == 0
    dated_lines = [
        line(f"e{offset}", order_date=date_at(offset)) for offset in (-400, -8, -7, 3)
    ]
    append(lake, *dated_lines, line("undated", order_date=None))
    report_df = recent_sales(lake, days=11)
    assert_rows_equal(
        report_df,
        [(date_at(-7), None, 1, 20.0, 10.0), (date_at(3), None, 1, 20.0, 10.0)],
    )
    assert sorted(Path(file).parent.name for file in report_df.inputFiles()) == [
        "day=10",
        "day=31",
    ]
