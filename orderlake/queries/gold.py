"""Streaming and batch jobs that build gold tables."""

import sys
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.refine import validate_and_deduplicate, to_silver_rows
from orderlake.operators.summaries import (
    CUSTOMER_ACTIVITY,
    CUSTOMER_SALES,
    GOLD_SUMMARIES,
    INGESTION_LAG,
    MARKET_WINDOWS,
    SALES_SUMMARY,
    SHIPPING_PERFORMANCE,
    Summary,
)
from orderlake.plans.backfill import load_exports
from orderlake.plans.rebuild import build_order_table, rebuild_summary, reconcile
from orderlake.plans.restatement import restate_daily_sales
from orderlake.queries import common_sql as sql
from orderlake.queries.dataset import (
    bronze_orders,
    create_empty_lake,
    create_lake_with_layer,
    order_export,
    silver_orders,
)
from orderlake.sources.lake import Lake
from orderlake.streaming.gold import (
    hourly_sales_table,
    start_gold,
    start_hourly_sales,
    start_ingestion_lag,
)
from orderlake.streaming.replay import replay_batches
from orderlake.streaming.runner import await_all


def read_summary(lake: Lake, summary: Summary) -> DataFrame:
    """Read a summary table without its ``processed_time`` column."""
    return lake.read_summary(summary).drop("processed_time")


def stacked_summaries(read_fn: Callable[[Summary], DataFrame]) -> DataFrame:
    """Union the three gold summaries, with the source name in ``summary`` and the key in ``group_key``."""
    summary_dfs = (
        read_fn(summary)
        .select(
            F.lit(summary.name).alias("summary"),
            F.col(*summary.key).cast("string").alias("group_key"),
            "*",
        )
        .drop(*summary.key)
        for summary in GOLD_SUMMARIES
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summary_dfs
    )


def gold_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into daily sales, customer sales and shipping performance, and return their union."""
    lake = create_lake_with_layer(spark, data_dir, "silver")
    await_all(start_gold(lake))
    return stacked_summaries(lake.read_summary).drop("processed_time")


GOLD_SUMMARIES_SQL = sql.union_summaries("silver_orders")


def backfill_to_served_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill exports into a lake seeded with order history, and read the served gold tables as plain Parquet."""
    lake = create_empty_lake(spark)
    lake.silver.append(to_silver_rows(silver_orders(spark, data_dir)))
    await_all(start_gold(lake))
    load_exports(order_export(spark, data_dir), lake)
    await_all(start_gold(lake))

    def read_served_parquet(summary: Summary) -> DataFrame:
        table = lake.summary(summary)
        path = (
            table
            if table.exists()
            else rebuild_summary(summary, lake, lake.silver.read())
        ).serve()
        print(path, file=sys.stderr)
        return spark.read.parquet(path)

    return stacked_summaries(read_served_parquet).drop("processed_time")


BACKFILLED_SUMMARIES_SQL = f"""
    WITH {sql.EXPORT_LINES},
    lines AS MATERIALIZED (
        SELECT {sql.ORDER_LIST} FROM silver_orders
        UNION ALL SELECT DISTINCT {sql.ORDER_LIST} FROM export_lines WHERE {sql.IS_VALID})
    {sql.union_summaries("lines")}"""


def _rebuild_and_read_summary(
    summary: Summary, spark: SparkSession, data_dir: str
) -> DataFrame:
    lake = create_lake_with_layer(spark, data_dir, "bronze")
    rebuild_summary(summary, lake)
    return read_summary(lake, summary)


def sales_summary_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily sales from raw bronze in one batch: validate, deduplicate and aggregate."""
    return _rebuild_and_read_summary(SALES_SUMMARY, spark, data_dir)


DAILY_SALES_SQL = f"WITH {sql.DEDUPED_BRONZE} {sql.daily_sales('kept')}"


def customer_sales_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild sales per customer from raw bronze in one batch."""
    return _rebuild_and_read_summary(CUSTOMER_SALES, spark, data_dir)


CUSTOMER_SALES_SQL = f"WITH {sql.DEDUPED_BRONZE} {sql.customer_sales('kept')}"


def shipping_performance_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild actual versus scheduled shipping days per shipping mode from raw bronze in one batch."""
    return _rebuild_and_read_summary(SHIPPING_PERFORMANCE, spark, data_dir)


SHIPPING_PERFORMANCE_SQL = (
    f"WITH {sql.DEDUPED_BRONZE} {sql.shipping_performance('kept')}"
)


def gold_orders_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order-level training table, excluding PII columns."""
    return build_order_table(create_lake_with_layer(spark, data_dir, "bronze")).read()


ORDER_TABLE_SQL = f"""
    WITH {sql.DEDUPED_BRONZE}
    SELECT event_id, order_id, order_item_id, customer_id, order_date, customer_segment, market, shipping_mode,
           product_price, order_item_quantity, order_item_discount, order_item_discount_rate, sales
    FROM kept"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and the two gold sales tables, then reconcile the stored data across layers."""
    lake = create_lake_with_layer(spark, data_dir, "bronze")
    lake.silver.append(to_silver_rows(validate_and_deduplicate(lake.read_bronze())))
    for summary in (SALES_SUMMARY, CUSTOMER_SALES):
        lake.summary(summary).replace(summary.compute(lake.silver.read()))
    return reconcile(lake)


LAYER_TOTALS_SQL = f"""
    WITH {sql.DEDUPED_BRONZE}
    SELECT 'bronze' AS stage, count(*) AS row_count,
           coalesce(sum(sales::DOUBLE) FILTER (NOT isnan(sales)), 0) AS total_sales FROM bronze_orders
    UNION ALL SELECT 'valid', count(*), coalesce(sum(sales::DOUBLE), 0) FROM bronze_orders WHERE {sql.IS_VALID}
    UNION ALL SELECT 'silver', count(*), coalesce(sum(sales::DOUBLE), 0) FROM kept
    UNION ALL SELECT 'sales_summary', count(*), coalesce(sum(total_sales), 0) FROM ({sql.daily_sales("kept")})
    UNION ALL
    SELECT 'customer_sales', count(*), coalesce(sum(total_customer_sales), 0) FROM ({sql.customer_sales("kept")})"""


def sales_summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late-arriving bronze events into historical daily sales, and return the restated days."""
    return restate_daily_sales(
        bronze_orders(spark, data_dir),
        create_lake_with_layer(spark, data_dir, "silver"),
    )


RESTATED_DAYS_SQL = f"""
    WITH {sql.NEW_BRONZE},
    events AS (SELECT *, false AS added FROM silver_orders UNION ALL SELECT *, true FROM fresh)
    SELECT order_date, count(*) FILTER (added) AS added_lines, sum(sales::DOUBLE) FILTER (NOT added) AS old_total_sales,
           sum(sales::DOUBLE) AS total_sales, avg(product_price::DOUBLE) AS avg_product_price
    FROM events GROUP BY order_date HAVING bool_or(added)"""


def customer_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order history in three batches, upserting only the customers present in each batch."""
    lake = create_empty_lake(spark)
    history_df = silver_orders(spark, data_dir).select(
        *CUSTOMER_ACTIVITY.inputs, "ingestion_time"
    )
    for _ in replay_batches(history_df, lake.silver.root, F.col("ingestion_time"), 3):
        await_all(start_gold(lake, summaries=[CUSTOMER_ACTIVITY]))
    return read_summary(lake, CUSTOMER_ACTIVITY)


CUSTOMER_ACTIVITY_SQL = """
    SELECT customer_id, count(*) AS line_count, sum(sales::DOUBLE) AS total_customer_sales,
           avg(sales::DOUBLE) AS avg_customer_sales,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM silver_orders GROUP BY customer_id"""


def hourly_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the bronze stream, and aggregate sales in hourly event-time windows."""
    lake = create_lake_with_layer(spark, data_dir, "bronze")
    await_all([start_hourly_sales(lake)])
    return hourly_sales_table(lake).read().drop("total_price")


HOURLY_SALES_SQL = f"""
    WITH {sql.DEDUPED_BRONZE}
    SELECT date_trunc('hour', {sql.to_utc("event_time")}) AS window_start, count(*) AS line_count,
           sum(order_item_quantity)::BIGINT AS units, sum(sales::DOUBLE) AS total_sales,
           avg(product_price::DOUBLE) AS avg_product_price
    FROM kept WHERE event_time IS NOT NULL GROUP BY window_start"""


def sliding_market_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per market from the silver stream in 24-hour windows that slide every six hours."""
    lake = create_lake_with_layer(spark, data_dir, "silver")
    await_all(start_gold(lake, summaries=[MARKET_WINDOWS]))
    return read_summary(lake, MARKET_WINDOWS)


MARKET_WINDOWS_SQL = f"""
    WITH windows AS (
        SELECT market, sales,
               time_bucket(INTERVAL 6 HOUR, {sql.to_utc("event_time")}) - to_hours(unnest([0, 6, 12, 18])) AS window_start
        FROM silver_orders WHERE event_time IS NOT NULL)
    SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, market, count(*) AS line_count,
           sum(sales::DOUBLE) AS total_sales, avg(sales::DOUBLE) AS avg_sales
    FROM windows GROUP BY window_start, market"""


def ingestion_lag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor event-to-ingestion lag per hour to detect outages, late events and clock skew."""
    lake = create_lake_with_layer(spark, data_dir, "bronze")
    await_all([start_ingestion_lag(lake)])
    return read_summary(lake, INGESTION_LAG)


INGESTION_LAG_SQL = f"""
    SELECT date_trunc('hour', {sql.to_utc("ingestion_time")}) AS hour_start, count(*) AS row_count,
           count(*) - count(event_time) AS untimed_rows, avg(delay) AS avg_lag_seconds, max(delay) AS max_lag_seconds,
           count(*) FILTER (delay > 3600) AS late_rows, count(*) FILTER (delay < 0) AS early_rows,
           count(*) FILTER (order_date < {sql.to_utc("event_time")}::DATE) AS backdated_rows
    FROM (SELECT *, (epoch_us(ingestion_time) - epoch_us(event_time)) / 1e6 AS delay FROM bronze_orders)
    GROUP BY hour_start"""
