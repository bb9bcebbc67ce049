from pathlib import Path

import pytest

from orderlake.operators.refine import validate_and_deduplicate, to_silver_rows
from orderlake.operators.summaries import CUSTOMER_SALES, SALES_SUMMARY, daily_sales
from orderlake.plans.backfill import merge_into_silver
from orderlake.plans.order_lines import overwrite_order_lines, upsert_order_lines
from orderlake.plans.rebuild import (
    ReconciliationError,
    build_order_table,
    rebuild_summary,
    reconcile,
)
from orderlake.plans.restatement import restate_daily_sales
from orderlake.schema import LINE_COLUMNS, PII_COLUMNS
from orderlake.sources.versions import VersionedTable
from tests.builders import (
    BASE_DATE,
    timestamp_at,
    date_at,
    make_df,
    append_parquet_file,
    line,
)
from tests.comparison import assert_rows_equal, collect_rows


def append_silver_history(lake, *lines):
    lake.silver.append(to_silver_rows(make_df(lake.spark, lines)))


def test_validate_and_deduplicate_is_idempotent(spark):
    deduplicated_df = validate_and_deduplicate(
        make_df(
            spark,
            [
                line("e1"),
                line("e1"),
                line("e1", ingestion_time=timestamp_at(-1), sales=0.0),
                line(None),
            ],
        )
    )
    assert deduplicated_df.columns == list(LINE_COLUMNS)
    assert deduplicated_df.count() == 2
    assert_rows_equal(
        validate_and_deduplicate(deduplicated_df), collect_rows(deduplicated_df)
    )


def test_merge_inserts_only_new_events_without_rewriting_other_partitions(spark, lake):
    append_silver_history(lake, line("e1"), line("e2", order_date=date_at(-40)))
    old_partition = Path(lake.silver.root.uri) / "year=2023"
    mtimes_before = {path: path.stat().st_mtime_ns for path in old_partition.rglob("*")}
    bronze_df = make_df(
        spark,
        [
            line("e2", sales=99.0, order_date=date_at(-40)),
            line("e3", market="North"),
            line(None),
        ],
    )

    inserted_df = merge_into_silver(bronze_df, lake)
    assert_rows_equal(
        inserted_df.select("event_id", "market"), [("e3", "North"), (None, None)]
    )
    assert merge_into_silver(bronze_df, lake).isEmpty()
    assert_rows_equal(
        lake.silver.read().select("event_id", "sales"),
        [(event_id, 20.0) for event_id in ("e1", "e2", "e3", None)],
    )
    assert {
        path: path.stat().st_mtime_ns for path in old_partition.rglob("*")
    } == mtimes_before


def test_upsert_never_overwrites_newer_event_with_older(spark, lake):
    history = [
        line("a1", order_item_id=1, event_time=timestamp_at(5)),
        line("a0", order_item_id=1, event_time=None),
        line("b1", order_item_id=2),
        line("no line"),
    ]
    overwrite_order_lines(make_df(spark, history), lake.order_lines)
    first_batch = [
        line("a2", order_item_id=1, event_time=timestamp_at(4)),
        line("b2", order_item_id=2),
        line(None, order_item_id=3),
    ]
    second_batch = [
        line("b15", order_item_id=2),
        line("c0", order_item_id=3, event_time=None),
    ]
    for events in (first_batch, first_batch, second_batch):
        upsert_order_lines(make_df(spark, events), lake.order_lines)
        order_lines_df = lake.order_lines.read()
        assert order_lines_df.columns == [*LINE_COLUMNS, "outcome"]
        assert_rows_equal(
            order_lines_df.select("order_item_id", "event_id", "outcome"),
            [(1, "a1", "unchanged"), (2, "b2", "updated"), (3, None, "inserted")],
        )


def test_restatement_counts_each_event_once_after_interrupted_run(
    spark, lake, monkeypatch
):
    history = [
        line("e1"),
        line("e2", order_date=None),
        line("e3", order_date=date_at(-1)),
    ]
    first_batch = [
        line("e1", sales=99.0, ingestion_time=timestamp_at(1)),
        line("e4", product_price=40.0),
        line(None, order_date=None),
    ]
    second_batch = [*first_batch, line("e5", order_date=date_at(1))]
    append_silver_history(lake, *history)
    rebuild_summary(SALES_SUMMARY, lake, lake.silver.read())

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "replace", raise_interrupt)
        restate_daily_sales(make_df(spark, first_batch), lake)

    changes_df = restate_daily_sales(make_df(spark, first_batch), lake)
    assert_rows_equal(
        changes_df, [(BASE_DATE, 1, 20.0, 40.0, 25.0), (None, 1, 20.0, 40.0, 10.0)]
    )
    assert_rows_equal(restate_daily_sales(make_df(spark, first_batch), lake), [])
    assert_rows_equal(
        restate_daily_sales(make_df(spark, second_batch), lake),
        [(date_at(1), 1, None, 20.0, 10.0)],
    )
    rebuilt_df = daily_sales(
        validate_and_deduplicate(make_df(spark, history + second_batch))
    )
    assert_rows_equal(
        lake.summary(SALES_SUMMARY).read().select(*rebuilt_df.columns),
        collect_rows(rebuilt_df),
    )


def test_restatement_matches_rebuild_after_new_silver_appends(spark, lake):
    unaffected_event = line("e0", order_date=date_at(-9))
    late_event = line("e2", order_date=date_at(1))
    append_silver_history(lake, unaffected_event, line("e1"))
    restate_daily_sales(make_df(spark, [late_event]), lake)
    processed_times = dict(
        collect_rows(
            lake.read_summary(SALES_SUMMARY).select("order_date", "processed_time")
        )
    )
    append_silver_history(lake, line("e2"), line("e3", order_date=date_at(2)))

    assert_rows_equal(
        restate_daily_sales(make_df(spark, [late_event, line("e4")]), lake),
        [(BASE_DATE, 1, 20.0, 60.0, 10.0)],
    )
    restated_rows = collect_rows(
        spark.read.parquet(f"{lake.root.uri}/gold/sales_summary")
    )
    assert_rows_equal(
        [row[:2] for row in restated_rows],
        [(date_at(-9), 20.0), (BASE_DATE, 60.0), (date_at(2), 20.0)],
    )
    assert min(restated_rows)[-1] == processed_times[date_at(-9)]
    assert restate_daily_sales(make_df(spark, [late_event, line("e4")]), lake).isEmpty()
    assert_rows_equal(lake.read_summary(SALES_SUMMARY), restated_rows)


def test_order_table_excludes_pii_and_is_fully_overwritten(lake):
    append_parquet_file(lake.bronze, [line("e1", customer_street="1 Made-up Street")])
    build_order_table(lake)
    append_parquet_file(lake.bronze, [line("e2")])
    orders_df = build_order_table(lake).read()
    assert set(orders_df.columns).isdisjoint(PII_COLUMNS)
    assert_rows_equal(orders_df.select("event_id"), [("e1",), ("e2",)])


@pytest.mark.parametrize("stage", ["silver", "sales_summary", "customer_sales"])
def test_reconciliation_error_identifies_mismatched_stage(spark, lake, stage):
    lines = [line("e1", sales=1e6), line("e2", sales=0.01)]
    append_parquet_file(lake.bronze, lines)
    append_silver_history(lake, *(lines[:1] if stage == "silver" else lines))
    for summary in (SALES_SUMMARY, CUSTOMER_SALES):
        table = rebuild_summary(summary, lake)
        if summary.name == stage:
            table.replace(summary.compute(make_df(spark, lines[:1])))
    with pytest.raises(ReconciliationError, match=f"sales of {stage} match"):
        reconcile(lake)
