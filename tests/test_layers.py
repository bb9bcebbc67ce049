"""Tests for streaming restarts and failure recovery across the bronze, silver and gold layers."""

import os
import shutil
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from orderlake.operators.refine import (
    VALIDATION_RULES,
    validate_and_deduplicate,
    to_silver_rows,
)
from orderlake.operators.summaries import (
    CUSTOMER_ACTIVITY,
    CUSTOMER_SALES,
    GOLD_SUMMARIES,
    MARKET_WINDOWS,
    SALES_SUMMARY,
    SHIPPING_PERFORMANCE,
    Summary,
)
from orderlake.plans.backfill import merge_into_silver
from orderlake.plans.end_to_end import get_lake_topic, start_layers, topic_to_gold
from orderlake.plans.rebuild import reconcile
from orderlake.queries.gold import read_summary
from orderlake.schema import MESSAGE_SCHEMA, PII_COLUMNS
from orderlake.sources.dated import DatePartitionedTable
from orderlake.sources.file_streams import TriggerConfig
from orderlake.streaming.bronze import DEAD_LETTERS, start_dead_letters
from orderlake.streaming.gold import (
    hourly_sales_table,
    start_gold,
    start_hourly_sales,
    start_summary,
)
from orderlake.streaming.replay import split_into_batches
from orderlake.streaming.runner import running, await_all
from orderlake.streaming.silver import (
    DROPPED_ROWS,
    REJECTS,
    start_bounded_silver,
    start_rejects,
    start_silver,
)
from tests.builders import (
    NAN,
    BASE_DATE,
    timestamp_at,
    date_at,
    remove_last_commit,
    make_df,
    append_parquet_file,
    line,
    make_message_rows,
    make_payload,
)
from tests.comparison import assert_rows_equal, collect_rows


def build_shipping_fields(mode, actual_days, scheduled_days):
    return {
        "shipping_mode": mode,
        "days_for_shipping_real": actual_days,
        "days_for_shipment_scheduled": scheduled_days,
    }


FIRST_BATCH = [
    line("e1", customer_id=0, sales=777.0, ingestion_time=timestamp_at(1)),
    line("e1", customer_id=0, **build_shipping_fields("Ground", 4, 4)),
    line("e1", customer_id=0, **build_shipping_fields("Ground", 4, 4)),
    line(
        "e2",
        sales=90.0,
        product_price=30.0,
        latitude=NAN,
        **build_shipping_fields("Ground", None, 2),
    ),
    line("e3", customer_id=None),
    line("e4", sales=NAN),
    line("e5", product_price=-5.0),
    line("e6", order_item_quantity=None),
    line(
        None,
        customer_id=0,
        order_date=None,
        sales=40.0,
        product_price=40.0,
        **build_shipping_fields("Air", 1, 1),
    ),
]
SECOND_BATCH = [
    line("e1", sales=999.0, ingestion_time=timestamp_at(2)),
    line(
        "e2",
        sales=90.0,
        product_price=30.0,
        latitude=NAN,
        **build_shipping_fields("Ground", None, 2),
    ),
    line(
        "e4",
        order_date=date_at(1),
        sales=50.0,
        product_price=50.0,
        ingestion_time=timestamp_at(2),
        **build_shipping_fields("Air", 2, 1),
    ),
    line(None, sales=888.0, ingestion_time=timestamp_at(2)),
]
OLD_EPOCH_SECONDS = 1_500_000_000
EXPECTED_SILVER_SALES = [("e1", 20.0), ("e2", 90.0), ("e4", 50.0), (None, 40.0)]


def read_silver_sales(lake):
    return lake.silver.read().select("event_id", "sales")


def test_silver_and_gold_resume_after_restart(spark, lake):
    for batch in (FIRST_BATCH, SECOND_BATCH):
        append_parquet_file(lake.bronze, batch)
        await_all([start_silver(lake)])
        await_all(start_gold(lake))

    assert_rows_equal(read_silver_sales(lake), EXPECTED_SILVER_SALES)
    assert_rows_equal(
        lake.silver.read(),
        collect_rows(
            to_silver_rows(
                validate_and_deduplicate(make_df(spark, FIRST_BATCH + SECOND_BATCH))
            )
        ),
    )
    assert (Path(lake.silver.root.uri) / "year=2024/month=1/day=8").is_dir()
    assert_rows_equal(
        read_summary(lake, SALES_SUMMARY),
        [(BASE_DATE, 110.0, 20.0), (date_at(1), 50.0, 50.0), (None, 40.0, 40.0)],
    )
    assert_rows_equal(
        read_summary(lake, CUSTOMER_SALES), [(0, 60.0, 30.0), (7, 140.0, 70.0)]
    )
    assert_rows_equal(
        read_summary(lake, SHIPPING_PERFORMANCE),
        [("Ground", 4.0, 3.0), ("Air", 1.5, 1.0)],
    )
    assert all(
        lake.summary(summary).read().filter("processed_time IS NULL").isEmpty()
        for summary in GOLD_SUMMARIES
    )


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_silver_is_independent_of_batch_size(lake, files_per_batch):
    append_parquet_file(lake.bronze, FIRST_BATCH)
    append_parquet_file(lake.bronze, SECOND_BATCH)
    await_all([start_silver(lake, TriggerConfig(files_per_batch=files_per_batch))])
    assert_rows_equal(read_silver_sales(lake), EXPECTED_SILVER_SALES)


def test_retry_completes_partially_written_silver_batch(lake):
    append_parquet_file(lake.bronze, FIRST_BATCH + SECOND_BATCH)
    await_all([start_silver(lake)])
    remove_last_commit(lake.checkpoint("silver"))
    shutil.rmtree(Path(lake.silver.root.uri) / "year=2024/month=1/day=7")
    await_all([start_silver(lake)])
    assert_rows_equal(read_silver_sales(lake), EXPECTED_SILVER_SALES)


def test_checkpoint_loss_does_not_create_duplicates(lake):
    for batch in (FIRST_BATCH, SECOND_BATCH):
        append_parquet_file(lake.bronze, batch)
        await_all([start_silver(lake, TriggerConfig(files_per_batch=1))])
        await_all(start_gold(lake, summaries=[CUSTOMER_SALES]))
        shutil.rmtree(Path(lake.root.uri) / "checkpoints")
    assert_rows_equal(read_silver_sales(lake), EXPECTED_SILVER_SALES)
    assert_rows_equal(
        read_summary(lake, CUSTOMER_SALES), [(0, 60.0, 30.0), (7, 140.0, 70.0)]
    )


def test_deduplication_across_files_of_one_commit_keeps_lowest_offset(lake):
    for offset, sales in ((30, 300), (20, 200), (10, 5)):
        append_parquet_file(
            lake.root / "topic",
            make_message_rows([make_payload("e1", Sales=sales)], offset),
            MESSAGE_SCHEMA,
        )
    topic_to_gold(get_lake_topic(lake), lake, TriggerConfig(files_per_batch=1))
    assert len(lake.read_bronze().inputFiles()) > 1
    assert_rows_equal(read_silver_sales(lake), [("e1", 5.0)])


def test_file_with_old_modification_time_reaches_gold(lake):
    def run_streams(get_files_to_backdate):
        for layer, start_stream in (
            (lake.bronze, start_silver),
            (lake.silver.root, partial(start_summary, SALES_SUMMARY)),
        ):
            for path in get_files_to_backdate(layer):
                os.utime(path, (OLD_EPOCH_SECONDS, OLD_EPOCH_SECONDS))
            await_all([start_stream(lake)])

    append_parquet_file(lake.bronze, [line("e1")])
    run_streams(lambda layer: [])
    existing_files = set(Path(lake.root.uri).rglob("*.parquet"))
    append_parquet_file(lake.bronze, [line("e2")])
    run_streams(lambda layer: set(Path(layer.uri).rglob("*.parquet")) - existing_files)
    assert_rows_equal(read_summary(lake, SALES_SUMMARY), [(BASE_DATE, 40.0, 10.0)])


def test_backfill_adds_only_backfilled_ids_to_deduplication_state(spark, lake):
    append_parquet_file(lake.bronze, [line(f"s{i}", sales=1.0) for i in range(5)])
    await_all([start_silver(lake)])
    merge_into_silver(make_df(spark, [line("e1"), line(None)]), lake)
    for event_ids in (["e2", "e1"], [None, "e3"]):
        append_parquet_file(
            lake.bronze, [line(event_id, sales=5.0) for event_id in event_ids]
        )
        await_all([start_silver(lake)])
    assert_rows_equal(
        read_silver_sales(lake).filter("sales > 1"),
        [("e1", 20.0), (None, 20.0), ("e2", 5.0), ("e3", 5.0)],
    )
    assert_rows_equal(
        spark.read.parquet((lake.checkpoint("silver") / "foreign_keys").uri),
        [("e1",), (None,)],
    )


def test_silver_is_read_only_on_retry_and_only_for_affected_partitions(
    lake, monkeypatch
):
    scanned_partitions = []
    original_read = DatePartitionedTable.read

    def spy_read(*args):
        scanned_partitions.extend(
            Path(file).parent.name for file in original_read(*args).inputFiles()
        )
        return original_read(*args)

    monkeypatch.setattr(DatePartitionedTable, "read", spy_read)
    for batch in ([line("e1", order_date=date_at(-3)), line("e2")], [line("e3")]):
        append_parquet_file(lake.bronze, batch)
        await_all([start_silver(lake)])
    assert scanned_partitions == []
    remove_last_commit(lake.checkpoint("silver"))
    await_all([start_silver(lake)])
    assert set(scanned_partitions) == {"day=7"}
    assert lake.silver.read().count() == 3


def test_new_stream_starts_from_compacted_files_and_ignores_later_compactions(
    spark, lake
):
    merge_into_silver(make_df(spark, [line("e1"), line("e2", order_date=None)]), lake)
    lake.silver.compact()
    for path in list(lake.superseded()):
        Path(path.removeprefix("file:")).unlink()
    for event_id in ("e3", "e4"):
        merge_into_silver(make_df(spark, [line(event_id), line("e1")]), lake)
        await_all(start_gold(lake, summaries=[SALES_SUMMARY]))
        lake.silver.compact()
    await_all(start_gold(lake, summaries=[SALES_SUMMARY, CUSTOMER_SALES]))
    assert_rows_equal(
        read_summary(lake, SALES_SUMMARY), [(BASE_DATE, 60.0, 10.0), (None, 20.0, 10.0)]
    )
    assert_rows_equal(read_summary(lake, CUSTOMER_SALES), [(7, 80.0, 20.0)])


def test_excluded_pii_columns_are_not_written_to_silver(spark, lake):
    append_parquet_file(
        lake.bronze,
        [line("e1", customer_street="1 Made-up Street", customer_city="Kept")],
    )
    await_all([start_silver(lake, withhold=PII_COLUMNS)])
    assert set(spark.read.parquet(lake.silver.root.uri).columns).isdisjoint(PII_COLUMNS)
    assert_rows_equal(
        lake.silver.read().select("customer_street", "customer_city"), [(None, "Kept")]
    )


def test_gold_is_empty_without_valid_rows(lake):
    append_parquet_file(
        lake.root / "topic",
        make_message_rows([make_payload("e1", Sales=0)]),
        MESSAGE_SCHEMA,
    )
    topic_to_gold(get_lake_topic(lake), lake)
    assert [row.row_count for row in reconcile(lake).orderBy("stage").collect()] == [
        1,
        0,
        0,
        0,
        0,
    ]


def test_backfill_and_compaction_between_runs_do_not_double_count_in_gold(spark, lake):
    append_parquet_file(lake.bronze, [line("e1")])
    await_all([start_silver(lake)])
    await_all(start_gold(lake, summaries=[SALES_SUMMARY]))
    merge_into_silver(make_df(spark, [line("e2")]), lake)
    lake.silver.compact()
    append_parquet_file(lake.bronze, [line("e2"), line("e3")])
    await_all([start_silver(lake)])
    await_all(start_gold(lake, summaries=[SALES_SUMMARY]))
    assert_rows_equal(read_summary(lake, SALES_SUMMARY), [(BASE_DATE, 60.0, 10.0)])


def test_replaying_uncommitted_batches_is_idempotent_in_every_layer(lake):
    topic_dir = lake.root / "topic"
    topic = get_lake_topic(lake)
    batches = [
        [
            make_payload("e1", Sales=0),
            make_payload("e1", Sales=5),
            make_payload("e1", Sales=600),
            None,
        ],
        [make_payload("e1", Sales=700), make_payload("e2", Sales=10)],
        [make_payload("e2", Sales=800), make_payload("e3", Sales=30, Customer_Id=0)],
    ]
    for batch_index, payloads in enumerate(batches):
        append_parquet_file(
            topic_dir,
            make_message_rows(payloads, 10 * batch_index)[::-1],
            MESSAGE_SCHEMA,
        )
        topic_to_gold(topic, lake)
        if batch_index < 2:
            for layer in (
                "bronze",
                "silver",
                *(summary.name for summary in GOLD_SUMMARIES),
            ):
                remove_last_commit(lake.checkpoint(layer))
    rows_before_rerun = collect_rows(lake.summary(CUSTOMER_SALES).read())
    topic_to_gold(topic, lake)

    assert_rows_equal(lake.summary(CUSTOMER_SALES).read(), rows_before_rerun)
    assert_rows_equal(
        read_summary(lake, CUSTOMER_SALES), [(7, 15.0, 7.5), (0, 30.0, 30.0)]
    )
    assert {row.stage: row.row_count for row in reconcile(lake).collect()} == {
        "bronze": 8,
        "valid": 6,
        "silver": 3,
        "sales_summary": 1,
        "customer_sales": 2,
    }


def test_gold_is_readable_while_streams_are_running(spark, lake):
    with running(
        start_layers(
            get_lake_topic(lake), lake, TriggerConfig(interval="200 milliseconds")
        )
    ) as queries:
        snapshots = []
        for offset in range(2):
            append_parquet_file(
                lake.root / "topic",
                make_message_rows([make_payload(f"e{offset}")], offset),
                MESSAGE_SCHEMA,
            )
            for query in queries:
                query.processAllAvailable()
            snapshots.append(lake.summary(SALES_SUMMARY).read())
        earlier, later = (snapshot.first() for snapshot in snapshots)
    assert (earlier.total_sales, later.total_sales) == (20, 40)
    assert earlier.processed_time < later.processed_time
    assert not spark.streams.active


def test_summary_failure_stops_all_streams_and_propagates_error(spark, lake):
    def aggregate_with_error(df):
        return df.groupBy("market").agg(
            F.max(F.raise_error(F.concat(F.lit("cannot sum "), "event_id")).cast("int"))
        )

    append_parquet_file(lake.silver.root, [line("e1")])
    summaries = [
        SALES_SUMMARY,
        Summary("broken", ("market",), ("market",), aggregate_with_error),
    ]
    with pytest.raises(StreamingQueryException, match="cannot sum e1"):
        await_all(start_gold(lake, TriggerConfig(interval="1 second"), summaries))
    assert not spark.streams.active


def test_stream_startup_failure_stops_other_streams(spark, lake):
    invalid_summary = Summary(
        "broken", ("market",), ("market",), lambda df: df.groupBy("markte").count()
    )
    with pytest.raises(AnalysisException, match="markte"):
        start_gold(
            lake, TriggerConfig(interval="1 second"), [SALES_SUMMARY, invalid_summary]
        )
    assert not spark.streams.active


def test_only_changed_customers_are_upserted_with_new_processed_time(lake):
    table = lake.summary(CUSTOMER_ACTIVITY)
    append_parquet_file(
        lake.silver.root,
        [
            line("e1", customer_id=1),
            line("e2", customer_id=2),
            line("e3", customer_id=2),
        ],
    )
    await_all(start_gold(lake, summaries=[CUSTOMER_ACTIVITY]))
    before = dict(collect_rows(table.read().select("customer_id", "processed_time")))
    append_parquet_file(
        lake.silver.root,
        [line("e4", customer_id=2, sales=50.0, order_date=date_at(-300))],
    )
    await_all(start_gold(lake, summaries=[CUSTOMER_ACTIVITY]))
    after = dict(collect_rows(table.read().select("customer_id", "processed_time")))
    versions = table.versions.current()

    assert after[1] == before[1] and after[2] > before[2]
    assert table.read_version(versions[-1]).count() == 1
    remove_last_commit(lake.checkpoint(CUSTOMER_ACTIVITY.name))
    await_all(start_gold(lake, summaries=[CUSTOMER_ACTIVITY]))
    assert table.versions.current() == versions
    assert_rows_equal(
        read_summary(lake, CUSTOMER_ACTIVITY),
        [
            (1, 1, 20.0, 20.0, BASE_DATE, BASE_DATE),
            (2, 3, 90.0, 30.0, date_at(-300), BASE_DATE),
        ],
    )


def test_late_row_updates_hourly_window_once(lake):
    batches = [
        [
            line("e1", event_time=timestamp_at(0.99)),
            line("e2", event_time=None),
            line("e3", event_time=timestamp_at(900)),
        ],
        [
            line("e1", ingestion_time=timestamp_at(901)),
            line("e2", ingestion_time=timestamp_at(901)),
            line("e4", product_price=30.0),
        ],
    ]
    for batch in batches:
        append_parquet_file(lake.bronze, batch)
        await_all([start_hourly_sales(lake)])
        remove_last_commit(lake.checkpoint("hourly_sales"))
    await_all([start_hourly_sales(lake)])
    assert_rows_equal(
        hourly_sales_table(lake).read().drop("total_price"),
        [
            (datetime(2024, 1, 7), 2, 4, 40.0, 20.0),
            (datetime(2024, 2, 13, 12), 1, 2, 20.0, 10.0),
        ],
    )


def test_row_counts_in_four_sliding_windows_regardless_of_lateness(lake):
    for batch in (
        [line("e1", event_time=timestamp_at(2400)), line("e2", event_time=None)],
        [line("e3", event_time=timestamp_at(18))],
    ):
        append_parquet_file(lake.silver.root, batch)
        await_all(start_gold(lake, summaries=[MARKET_WINDOWS]))
    windows = sorted(collect_rows(read_summary(lake, MARKET_WINDOWS)))
    assert len(windows) == 8
    assert windows[:4] == [
        (datetime(2024, 1, 7, h), datetime(2024, 1, 8, h), None, 1, 20, 20)
        for h in (0, 6, 12, 18)
    ]


def test_bounded_state_evicts_expired_events_and_counts_dropped_rows(spark, lake):
    rows_missing_id_or_time = [line(None), line("x", event_time=None)]
    append_parquet_file(
        lake.bronze,
        [
            line("old"),
            line("old"),
            line("new", event_time=timestamp_at(100)),
            *rows_missing_id_or_time,
        ],
    )
    await_all([start_bounded_silver(lake, "24 hours")])
    append_parquet_file(
        lake.bronze,
        [
            line("old"),
            line("new", event_time=timestamp_at(100)),
            line("just_late", event_time=timestamp_at(76)),
            line("just_in_time", event_time=timestamp_at(76.001)),
        ],
    )
    await_all([start_bounded_silver(lake, "24 hours")])

    assert_rows_equal(
        lake.silver.read().select("event_id"), [("old",), ("new",), ("just_in_time",)]
    )
    assert lake.report(DROPPED_ROWS).read().first().asDict() == {
        "kept_rows": 3,
        "repeated_rows": 2,
        "late_rows": 2,
        "unstamped_rows": 2,
    }
    state_df = spark.read.format("statestore").load(
        lake.checkpoint("bounded_silver").uri
    )
    assert_rows_equal(state_df.select("key.event_id"), [("new",), ("just_in_time",)])


def test_retry_does_not_duplicate_quarantined_rows(lake):
    append_parquet_file(
        lake.root / "topic",
        make_message_rows([b"\xff\x00", b"\xff\x00", make_payload("e1")]),
        MESSAGE_SCHEMA,
    )
    append_parquet_file(
        lake.bronze,
        [
            line("e1"),
            line("e1", sales=NAN),
            line("e1", sales=NAN),
            {"ingestion_time": timestamp_at()},
        ],
    )
    for _ in range(2):
        await_all([start_dead_letters(get_lake_topic(lake), lake), start_rejects(lake)])
        remove_last_commit(lake.checkpoint(DEAD_LETTERS))
        remove_last_commit(lake.checkpoint(REJECTS))

    read_parquet = lake.spark.read.parquet
    assert_rows_equal(
        read_parquet(lake.quarantine(DEAD_LETTERS).uri).select("message_value"),
        [(b"\xff\x00",)] * 2,
    )
    assert_rows_equal(
        read_parquet(lake.quarantine(REJECTS).uri).select(
            "product_price", *VALIDATION_RULES
        ),
        [(10.0, False, True, False, False)] * 2 + [(None, True, True, True, True)],
    )


@pytest.mark.parametrize("positions", [[5, 1, None, 3, 3, 3, 3, 9], [None], []])
@pytest.mark.parametrize("count", [1, 3])
def test_split_into_batches_yields_each_row_once_in_order(spark, positions, count):
    df = make_df(spark, [(position,) for position in positions], "position int")
    batches = [
        [position for (position,) in collect_rows(batch_df)]
        for batch_df in split_into_batches(df, F.col("position"), count)
    ]

    def sort_nulls_last(values):
        return sorted(values, key=lambda position: position or 99)

    assert [
        position for batch in batches for position in sort_nulls_last(batch)
    ] == sort_nulls_last(positions)
