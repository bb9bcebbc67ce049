import csv
import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlake.operators.events import decode_events
from orderlake.operators.exports import (
    find_malformed_records,
    inspect_files,
    order_lines,
)
from orderlake.operators.summaries import SALES_SUMMARY
from orderlake.plans.backfill import load_exports
from orderlake.plans.end_to_end import exports_to_gold, get_lake_topic
from orderlake.plans.publishing import (
    SKIPPED_FILES,
    broken_lines_table,
    publish_exports,
)
from orderlake.queries.exports import publish_csv_folder
from orderlake.session import overriding
from orderlake.sources import csv_records
from orderlake.sources.exports import Exports
from orderlake.sources.file_streams import TriggerConfig
from orderlake.streaming.export_watch import publishing_log, start_export_watch
from orderlake.streaming.runner import await_all
from tests.builders import (
    HEADERS,
    BASE_DATE,
    encode_csv_record,
    build_export_records,
    remove_last_commit,
    build_record_rows,
    records,
    write_csv,
)
from tests.comparison import assert_rows_equal, collect_rows


def parse_order_lines(spark, files):
    records_df = records(spark, files)
    return order_lines(records_df, inspect_files(records_df))


def collect_with_basenames(df):
    return [(Path(file_path).name, *rest) for file_path, *rest in collect_rows(df)]


def test_cells_map_to_columns_using_per_file_headers(spark):
    cells = {
        "customer_city": " São Paulo ",
        "customer_street": '5, "Old" Road\nrear\\',
        "customer_zipcode": "00725",
        "market": "NaN",
        "customer_id": "1001.0",
    }
    files = {
        "plain.csv": build_export_records(cells),
        "turned.csv": build_export_records(cells, headers=("Till", *reversed(HEADERS))),
        "quoted.csv": build_export_records(cells, quoting=csv.QUOTE_ALL),
    }
    expected = (
        " São Paulo ",
        '5, "Old" Road\nrear\\',
        "00725",
        "NaN",
        1001,
        BASE_DATE,
        None,
    )
    assert_rows_equal(
        parse_order_lines(spark, files).select(*cells, "order_date", "type"),
        [expected] * 3,
    )


def test_long_cell_with_many_quotes_is_not_truncated(spark):
    description = '12" x 8", ' * 50_000
    row = parse_order_lines(
        spark, {"a.csv": build_export_records({"product_description": description})}
    ).first()
    assert row.product_description == description


def test_inspect_files_validates_headers(spark):
    invalid_headers = [
        header.upper() if header == "Sales" else header
        for header in HEADERS
        if header != "Market"
    ]
    files = {
        "good.csv": [*build_export_records({}, {}), b""],
        "header_only.csv": build_export_records(headers=(*HEADERS, "b", "B")),
        "cased.csv": build_export_records({}, headers=invalid_headers),
        "blank_header.csv": [b"", b"1,2"],
    }
    all_headers = "|".join(sorted(HEADERS))
    headerless_df = records(spark, {"headless.csv": [b"gone", b"1,2"]}).filter(
        "record_no > 0"
    )
    assert_rows_equal(
        inspect_files(records(spark, files).union(headerless_df)).drop("headers"),
        [
            ("good.csv", "", "", 2, True),
            ("header_only.csv", "", "B|b", 0, True),
            ("cased.csv", "Market|Sales", "SALES", 1, False),
            ("blank_header.csv", all_headers, "", 1, False),
            ("headless.csv", all_headers, "", 1, False),
        ],
    )
    assert_rows_equal(
        parse_order_lines(spark, files).select("file_name", "record_no"),
        [("good.csv", 1), ("good.csv", 2)],
    )


def test_malformed_records_report_unparseable_cells_and_column_count_mismatches(spark):
    header, valid_record, malformed_record = build_export_records(
        {"order_item_quantity": "2.0", "latitude": ""},
        {
            "sales": "12,50",
            "order_item_quantity": "2.5",
            "order_date": "2/30/2025 1:00",
            "market": "?",
        },
    )
    records_df = records(
        spark,
        {
            "a.csv": [
                header,
                valid_record,
                malformed_record,
                valid_record + b",",
                b"CARD, 3",
            ]
        },
    )
    malformed_df = find_malformed_records(records_df, inspect_files(records_df))
    assert_rows_equal(
        malformed_df.selectExpr("record_no", "inline(faults)"),
        [
            (2, "sales", "12,50"),
            (2, "order_item_quantity", "2.5"),
            (2, "order_date", "2/30/2025 1:00"),
            (3, "_long", None),
            (4, "_short", None),
            (4, "days_for_shipping_real", " 3"),
        ],
    )
    assert malformed_df.filter("record_no = 2").first().record_bytes == malformed_record


@pytest.mark.parametrize(
    ("split_bytes", "line_end"), [("128m", b"\n"), ("97", b"\n"), ("211", b"\r\n")]
)
def test_parsed_records_do_not_depend_on_split_boundaries(
    spark, folder, tmp_path, split_bytes, line_end
):
    rng = random.Random(3)
    fragments = [
        "é",
        ",",
        '"',
        "\n",
        "\r\n",
        "\n\n\n",
        "word",
        "x" * 120 + "\n",
        "\\",
        "\x85",
    ]

    def generate_record():
        cells = ("".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(3))
        return rng.choice(
            [encode_csv_record(cells)] * 6 + [b"", b'an inch mark 12",plain']
        )

    files = {
        name: [generate_record() for _ in range(40)] for name in ("a.csv", "b.csv")
    }
    for name, content in files.items():
        write_csv(tmp_path / name, content, line_end)
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows_equal(
            collect_with_basenames(Exports(folder).records()), build_record_rows(files)
        )


@pytest.mark.parametrize("split_bytes", ["128m", "1500"])
def test_truncated_file_is_reported_and_complete_records_are_kept(
    spark, tmp_path, split_bytes
):
    complete_records = build_export_records(
        *({"order_city": f"two\nlines {i}"} for i in range(100))
    )
    write_csv(tmp_path / "cut.csv", [*complete_records, b'CARD,"cut', b"off"], b"\r\n")
    write_csv(tmp_path / "skipped.csv", [b"a,b", b'1,"cut'])
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        result_df = publish_csv_folder(spark, str(tmp_path))
    expected = [(f"two\nlines {i}", None) for i in range(100)] + [
        (None, f"file:{tmp_path}/cut.csv")
    ]
    assert_rows_equal(result_df.select("order_city", "cut_file"), expected)


def test_lines_affected_by_stray_or_unclosed_quotes_are_quarantined_once(
    lake, folder, tmp_path, caplog
):
    header, unquoted, quoted = build_export_records({}, {"order_city": "a,b"})
    content = [
        header,
        unquoted,
        b'1,"stray',
        unquoted,
        quoted,
        unquoted,
        b'2,"never closed',
        unquoted,
    ]
    write_csv(tmp_path / "exports/a.csv", content)
    for _ in range(2):
        assert_rows_equal(
            load_exports(Exports(folder / "exports"), lake), [(BASE_DATE, 2)]
        )
    expected_errors = {
        2: "stray_quote",
        3: "stray_quote",
        4: "stray_quote",
        6: "unclosed_quote",
        7: "unclosed_quote",
    }
    quarantined_df = (
        broken_lines_table(lake).read().select("line_no", "line_bytes", "fault")
    )
    assert_rows_equal(
        quarantined_df,
        [
            (line_no, content[line_no], error)
            for line_no, error in expected_errors.items()
        ],
    )
    assert "5 export lines follow an unclosed or stray quote" in caplog.text


def test_oversized_record_is_rejected_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_BROADCAST_SPLITS", 0)
    write_csv(
        tmp_path / "a.csv",
        [b"a,b", b'1,"' + b"line\n" * 100 + b'"', b'2,"x\ny"', b"3,z"],
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        content = csv_records.parse_csv_content(
            csv_records.with_line_locations(spark.read.text(str(tmp_path))), 200
        )
        assert_rows_equal(
            content.records.drop("file_name"),
            [(0, b"a,b"), (2, b'2,"x\ny"'), (3, b"3,z")],
        )
        assert content.broken.count() == 101


def test_single_line_records_need_one_extra_scan_and_no_shuffle(folder, tmp_path):
    write_csv(
        tmp_path / "a.csv", build_export_records({}, {"order_city": "two\nlines"})
    )
    plan = Exports(folder).records()._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan text") == 1
        and "partitioning(" not in plan
        and "Window" not in plan
    )


def test_archived_records_round_trip_through_csv(spark, folder, tmp_path, data_dir):
    archived_rows = sorted(
        collect_rows(pq.read_table(f"{data_dir}/order_export.parquet"))
    )
    for file_name in {name for name, _, _ in archived_rows}:
        write_csv(
            tmp_path / file_name,
            [record for name, _, record in archived_rows if name == file_name],
        )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert_rows_equal(
            collect_with_basenames(Exports(folder).records()), archived_rows
        )


def test_publish_exports_reports_skipped_files_and_creates_new_events_per_run(
    lake, folder, tmp_path, caplog
):
    write_csv(
        tmp_path / "exports/good.csv", build_export_records({}, {}, {"customer_id": ""})
    )
    write_csv(
        tmp_path / "exports/bad.csv", build_export_records({}, headers=HEADERS[1:])
    )
    topic = get_lake_topic(lake)
    skipped_report = lake.report(SKIPPED_FILES)
    publish_exports(Exports(folder / "exports"), topic, lake)
    publish_exports(Exports(folder / "exports"), topic, lake)

    assert collect_with_basenames(skipped_report.read()) == [("bad.csv", "Type")]
    assert caplog.text.count("Skipped 1 export files") == 2
    events = decode_events(
        topic.read(), keep=["message_key", "topic_partition", "topic_offset"]
    ).collect()
    assert sorted(row.message_key or b"" for row in events) == [
        b"",
        b"",
        b"7",
        b"7",
        b"7",
        b"7",
    ]
    assert (
        len({row.event_id for row in events})
        == len({row.topic_offset for row in events})
        == 6
    )
    assert len({row.topic_partition for row in events if row.message_key}) == 1
    assert all(row.event_time for row in events)


def test_sentinel_dates_are_preserved_in_every_layer(lake, folder, tmp_path):
    sentinel_dates = {
        "1/1/0001 0:00": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "12/31/9999": date(9999, 12, 31),
    }
    write_csv(
        tmp_path / "exports/a.csv",
        build_export_records(
            *({"order_date": raw_date} for raw_date in sentinel_dates)
        ),
    )
    exports_to_gold(Exports(folder / "exports"), lake)
    assert_rows_equal(
        lake.read_summary(SALES_SUMMARY).select("order_date"),
        [(order_date,) for order_date in sentinel_dates.values()],
    )
    assert lake.silver.latest_day() == date(9999, 12, 31)


def test_load_exports_is_idempotent(lake, folder, tmp_path):
    content = build_export_records(
        {"order_city": "X", "latitude": "0.0"},
        {
            "order_city": "X",
            "latitude": "-0.0",
            "order_item_quantity": "2.0",
            "order_date": "2024-01-07",
        },
        {"order_country": "X", "latitude": "0.0"},
        {"order_date": ""},
        {"sales": "0"},
    )
    write_csv(tmp_path / "exports/a.csv", content)
    assert_rows_equal(
        load_exports(Exports(folder / "exports"), lake), [(BASE_DATE, 3), (None, 1)]
    )
    first_run_rows = collect_rows(lake.silver.read())
    assert len(first_run_rows) == 3

    write_csv(tmp_path / "exports/a_again.csv", content)
    assert_rows_equal(
        load_exports(Exports(folder / "exports"), lake), [(BASE_DATE, 6), (None, 2)]
    )
    assert_rows_equal(lake.silver.read(), first_run_rows)


def test_export_watcher_processes_archived_records_with_their_header(
    spark, lake, folder
):
    archive_path = folder / "exports.parquet"
    records(spark, {"a.csv": build_export_records({}, {})}).write.option(
        "maxRecordsPerFile", 1
    ).parquet(archive_path.uri)
    await_all(
        [
            start_export_watch(
                Exports(archive_path),
                get_lake_topic(lake),
                lake,
                TriggerConfig(files_per_batch=1),
            )
        ]
    )
    assert get_lake_topic(lake).read().count() == 2


def test_export_watcher_publishes_each_file_exactly_once_after_crash(
    lake, folder, tmp_path
):
    topic = get_lake_topic(lake)

    def run_watcher():
        await_all([start_export_watch(Exports(folder / "exports"), topic, lake)])

    write_csv(
        tmp_path / "exports/a.csv",
        build_export_records(
            {"order_city": "two\nlines"}, {"customer_id": "", "sales": "-5"}
        ),
    )
    write_csv(
        tmp_path / "exports/bad.csv", build_export_records({}, headers=HEADERS[1:])
    )
    run_watcher()
    remove_last_commit(lake.checkpoint("export_watch"))
    write_csv(
        tmp_path / "exports/b.csv",
        build_export_records({"sales": ""}, headers=HEADERS[::-1]),
    )
    old_mtime = 1_500_000_000
    os.utime(tmp_path / "exports/b.csv", (old_mtime, old_mtime))
    run_watcher()
    run_watcher()

    assert_rows_equal(
        decode_events(topic.read()).select("order_city", "sales"),
        [("two\nlines", 20.0), (None, -5.0), (None, None)],
    )
    assert_rows_equal(
        collect_with_basenames(publishing_log(lake).read()),
        [
            ("a.csv", True, "", 2, 1, 15.0),
            ("b.csv", True, "", 1, 0, None),
            ("bad.csv", False, "Type", 0, 0, None),
        ],
    )
