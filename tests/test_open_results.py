"""Tests for approximate and nondeterministic queries against exact values and error bounds."""

import json
import math

import pytest

from orderlake.operators.audits import heavy_customers, replayed_lines
from orderlake.operators.events import decode_events
from orderlake.queries import audits, common_sql, exports, reports, silver, whole_lake
from orderlake.queries.dataset import silver_orders
from orderlake.schema import EVENT_COLUMNS, EVENT_FIELDS
from tests.builders import INFINITY, timestamp_at, make_df, line
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.fixture(params=["large", "awkward"])
def tables(request, data_root, awkward_dir, open_database):
    dataset_dir = (
        awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")
    )
    return dataset_dir, open_database(dataset_dir)


def approx_count(exact_count: int):
    return pytest.approx(exact_count, abs=max(2, 0.05 * exact_count))


def test_active_customer_estimates_are_within_five_percent(spark, tables):
    dataset_dir, database = tables
    exact_counts = database.sql("""
        SELECT grain, CASE grain WHEN 'day' THEN order_date WHEN 'month' THEN date_trunc('month', order_date)::DATE END,
               count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain FROM silver_orders WHERE order_date IS NOT NULL)
        GROUP BY 1, 2""").fetchall()
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(reports.active_customers_approx(spark, dataset_dir))
    }
    assert actual == {
        (grain, start): (lines, approx_count(customers), approx_count(orders))
        for grain, start, lines, customers, orders in exact_counts
    }


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    dataset_dir, database = tables
    sales_sql = "SELECT market, customer_segment, list(sales::DOUBLE ORDER BY sales) FROM silver_orders GROUP BY ALL"
    sales_by_group = {row[:2]: row[2] for row in database.sql(sales_sql).fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(reports.sales_quantiles_approx(spark, dataset_dir))
    }
    assert actual.keys() == sales_by_group.keys()
    for group, sales in sales_by_group.items():
        count = len(sales)
        assert actual[group][:3] == (count, sales[0], sales[-1])
        for probability, value in zip(
            (0.25, 0.5, 0.75, 0.99), actual[group][3:], strict=True
        ):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = math.ceil((probability + 0.002) * count)
            assert value in sales[min_rank - 1 : max_rank]


def test_column_profile_has_exact_row_counts_and_approximate_distinct_counts(
    spark, tables
):
    dataset_dir, database = tables
    expected = {}
    for field in EVENT_FIELDS:
        column = f'"{field.column}"'
        is_nan = f"isnan({column})" if field.type == "float" else "false"
        *counts, distinct_count = database.sql(
            f"""
            SELECT count(*), count(*) FILTER ({column} IS NULL), count(*) FILTER ({is_nan}),
                   count(DISTINCT {column}) FILTER (NOT {is_nan}) FROM bronze_orders"""
        ).fetchall()[0]
        expected[field.column] = (*counts, approx_count(distinct_count))
    assert {
        row[0]: row[1:]
        for row in collect_rows(audits.bronze_column_profile(spark, dataset_dir))
    } == expected


def test_detects_heavy_hitter_among_low_frequency_customers(spark):
    customer_id_expr = "CASE WHEN id % 100 = 0 THEN 0 WHEN id % 250 = 1 THEN -1 ELSE id END AS customer_id"
    assert_rows_equal(
        heavy_customers(
            spark.range(200_000, numPartitions=16).selectExpr(customer_id_expr)
        ),
        [(0, 2000, 200_000)],
    )


def test_streaming_from_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bronze_orders"):
        silver.silver_refine(spark, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_infinite_sales_in_original_event_do_not_affect_excess_sales(spark):
    lines = [
        line("a1", order_item_id=1, sales=INFINITY),
        line("a2", order_item_id=1, event_time=timestamp_at(1)),
        line("b1", order_item_id=2),
        line("b2", order_item_id=2, event_time=None, sales=INFINITY),
    ]
    excess_sales_df = replayed_lines(make_df(spark, lines)).select(
        "original_event_id", "excess_sales"
    )
    assert_rows_equal(excess_sales_df, [("a1", 20.0), ("b1", INFINITY)])


def test_republished_messages_decode_to_stored_events(spark, data_dir):
    published_df = exports.republish_events(spark, data_dir)
    for event_id, key, value, field_count in collect_rows(published_df):
        payload = json.loads(value, parse_constant=pytest.fail)
        assert (payload["Event_id"], str(payload["Customer_Id"]), len(payload)) == (
            event_id,
            key,
            field_count,
        )
    stored_rows = collect_rows(silver_orders(spark, data_dir).select(*EVENT_COLUMNS))
    expected_rows = [
        tuple(None if isinstance(v, float) and not math.isfinite(v) else v for v in row)
        for row in stored_rows
    ]
    assert sorted(collect_rows(decode_events(published_df))) == sorted(expected_rows)


def test_bounded_state_keeps_all_events_within_watermark_without_duplicates(
    spark, tables
):
    dataset_dir, database = tables
    candidates = database.sql(
        f"""
        SELECT event_id, {common_sql.to_utc("event_time")}, order_item_id, customer_id, order_date, sales,
               event_time > newest - INTERVAL 24 HOUR
        FROM (SELECT *, max(event_time) OVER (ORDER BY ingestion_time) AS newest FROM bronze_orders)
        WHERE {common_sql.IS_VALID} AND event_id IS NOT NULL AND event_time IS NOT NULL"""
    ).fetchall()
    silver_rows = collect_rows(silver.silver_refine_bounded_state(spark, dataset_dir))
    assert set(silver_rows) <= {row[:-1] for row in candidates}
    assert len({row[:2] for row in silver_rows}) == len(silver_rows)
    assert {row[0] for row in silver_rows} >= {row[0] for row in candidates if row[-1]}


def test_compaction_leaves_one_file_per_partition_and_preserves_rows(
    spark, data_dir, database
):
    partitions_df = silver.silver_compaction(spark, data_dir)
    expected_sql = """
        SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, day(order_date)::INT AS day,
               count(*) AS line_count, sum(sales::DOUBLE) AS total_sales, 1::BIGINT AS files_after
        FROM silver_orders GROUP BY order_date"""
    assert_matches_sql(partitions_df.drop("files_before"), database, expected_sql)
    assert not partitions_df.filter("files_before > 1").isEmpty()


def test_final_live_snapshot_covers_entire_topic(spark, data_dir, database):
    snapshot_df = whole_lake.gold_live_snapshots(spark, data_dir).filter(
        "processed_time IS NOT NULL"
    )
    expected_sql = (
        f"WITH {common_sql.DEDUPED_MESSAGES} {common_sql.union_summaries('kept')}"
    )
    assert_matches_sql(snapshot_df.drop("processed_time"), database, expected_sql)


def test_every_exported_line_is_delivered_once(spark, data_dir, database, monkeypatch):
    monkeypatch.delenv(whole_lake.TRIAL_TOPIC_ENV_VAR, raising=False)
    (line_count,) = database.sql(
        f"WITH {common_sql.EXPORT_LINES} SELECT count(*) FROM export_lines"
    ).fetchall()[0]
    delivery_counts_df = (
        whole_lake.broker_delivery(spark, data_dir)
        .groupBy("transport")
        .sum("messages", "events")
    )
    assert_rows_equal(delivery_counts_df, [("folder", line_count, line_count)])
