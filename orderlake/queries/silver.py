"""Jobs that build and maintain the silver layer."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.keyed import null_safe_join
from orderlake.operators.refine import VALIDATION_RULES, get_new_events, to_silver_rows
from orderlake.plans.backfill import merge_into_silver
from orderlake.plans.order_lines import overwrite_order_lines, upsert_order_lines
from orderlake.plans.silver_upkeep import compact_silver, recent_sales
from orderlake.queries import common_sql as sql
from orderlake.queries.dataset import (
    bronze_orders,
    create_empty_lake,
    create_lake_with_layer,
    silver_orders,
)
from orderlake.schema import DATE_PARTITION_COLUMNS, PII_COLUMNS
from orderlake.sources.lake import Lake
from orderlake.streaming.replay import replay_batches, split_into_batches
from orderlake.streaming.runner import await_all
from orderlake.streaming.silver import (
    DEFAULT_HORIZON,
    REJECTS,
    start_bounded_silver,
    start_rejects,
    start_silver,
)


def _create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with its own copy of the order history in silver, partitioned by order date."""
    lake = create_empty_lake(spark)
    lake.silver.append(to_silver_rows(silver_orders(spark, data_dir)))
    return lake


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver, keeping the first valid record per event, and return the stored table."""
    lake = create_lake_with_layer(spark, data_dir, "bronze")
    await_all([start_silver(lake)])
    return lake.silver.read()


SILVER_ROWS_SQL = f"""
    WITH {sql.DEDUPED_BRONZE}
    SELECT * REPLACE ({sql.to_utc("event_time")} AS event_time, {sql.to_utc("ingestion_time")} AS ingestion_time),
           year(order_date)::INT AS year, month(order_date)::INT AS month, day(order_date)::INT AS day
    FROM kept"""


def silver_without_personal_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver without persisting PII (email, names, password, street), and return the result."""
    lake = create_lake_with_layer(spark, data_dir, "bronze")
    await_all([start_silver(lake, withhold=PII_COLUMNS)])
    return lake.silver.read().drop(*PII_COLUMNS)


SILVER_ROWS_WITHOUT_PII_SQL = (
    f"SELECT * EXCLUDE ({', '.join(PII_COLUMNS)}) FROM ({SILVER_ROWS_SQL})"
)


def silver_refine_bounded_state(
    spark: SparkSession, data_dir: str, horizon: str = DEFAULT_HORIZON
) -> DataFrame:
    """Replay bronze into silver in ingestion order, expiring deduplication state after ``horizon``."""
    lake = create_empty_lake(spark)
    for _ in replay_batches(
        bronze_orders(spark, data_dir), lake.bronze, F.col("ingestion_time"), 2
    ):
        await_all([start_bounded_silver(lake, horizon)])
    return lake.silver.read().select(
        "event_id", "event_time", "order_item_id", "customer_id", "order_date", "sales"
    )


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows, and report which validation rules each row fails."""
    lake = create_lake_with_layer(spark, data_dir, "bronze")
    await_all([start_rejects(lake)])
    flag_fields = ", ".join(f"{rule_name} boolean" for rule_name in VALIDATION_RULES)
    schema = f"event_id string, ingestion_time timestamp, order_item_id bigint, {flag_fields}"
    return spark.read.schema(schema).parquet(lake.quarantine(REJECTS).uri)


REJECTED_ROWS_SQL = f"""
    SELECT event_id, {sql.to_utc("ingestion_time")} AS ingestion_time, order_item_id,
           customer_id IS NULL AS no_customer,
           sales IS NULL OR isnan(sales) OR sales <= 0 AS bad_sales,
           product_price IS NULL OR isnan(product_price) OR product_price <= 0 AS bad_price,
           order_item_quantity IS NULL OR order_item_quantity <= 0 AS bad_quantity
    FROM bronze_orders WHERE NOT {sql.IS_VALID}"""

_MERGED_COLUMNS = (
    "event_id, order_item_id, customer_id, order_date, order_item_quantity, sales"
)


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into a stored copy of the order history, and flag new rows as ``inserted``."""
    lake = _create_lake_with_history(spark, data_dir)
    existing_df = lake.silver.read().withColumn("inserted", F.lit(False))
    inserted_df = merge_into_silver(bronze_orders(spark, data_dir), lake)
    merged_df = existing_df.unionByName(inserted_df.withColumn("inserted", F.lit(True)))
    return merged_df.select(*_MERGED_COLUMNS.split(", "), "ingestion_time", "inserted")


MERGED_SILVER_SQL = f"""
    WITH {sql.NEW_BRONZE}
    SELECT {_MERGED_COLUMNS}, {sql.to_utc("ingestion_time")} AS ingestion_time, false AS inserted FROM silver_orders
    UNION ALL SELECT {_MERGED_COLUMNS}, {sql.to_utc("ingestion_time")}, true FROM fresh"""


# Ingestion-time boundaries of an April 2025 outage: the stream stops, some days are backfilled, then it catches up.
_STOPPED, _BACKFILL_FROM, _BACKFILL_UNTIL, _CAUGHT_UP = (
    datetime(2025, 4, day, tzinfo=UTC) for day in (5, 8, 11, 12)
)


def silver_resume_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the silver stream, resume it after a backfill, restart it with a new checkpoint, and return the table."""
    lake = _create_lake_with_history(spark, data_dir)
    bronze_df = bronze_orders(spark, data_dir)
    ingested_at = F.col("ingestion_time")

    def stream_to_silver(batch_df: DataFrame, target_lake: Lake) -> None:
        batch_df.write.mode("append").parquet(target_lake.bronze.uri)
        await_all([start_silver(target_lake)])

    stream_to_silver(bronze_df.filter(ingested_at < _STOPPED), lake)
    merge_into_silver(
        bronze_df.filter(
            (ingested_at >= _BACKFILL_FROM) & (ingested_at < _BACKFILL_UNTIL)
        ),
        lake,
    )
    stream_to_silver(
        bronze_df.filter((ingested_at >= _STOPPED) & (ingested_at < _CAUGHT_UP)), lake
    )
    stream_to_silver(
        bronze_df.filter(ingested_at >= _CAUGHT_UP),
        Lake(spark, lake.root.uri, checkpoints="new_checkpoints"),
    )
    key_col, *other_cols = _MERGED_COLUMNS.split(", ")
    return lake.silver.read().select(
        key_col, "event_time", *other_cols, "ingestion_time", *DATE_PARTITION_COLUMNS
    )


RESUMED_SILVER_SQL = f"""
    WITH offers AS (
        SELECT *, 0 AS run FROM silver_orders
        UNION ALL
        SELECT *, CASE WHEN {sql.to_utc("ingestion_time")} < '{_STOPPED.date()}' THEN 1
                       WHEN {sql.to_utc("ingestion_time")} >= '{_BACKFILL_FROM.date()}'
                        AND {sql.to_utc("ingestion_time")} < '{_BACKFILL_UNTIL.date()}' THEN 2
                       ELSE 3 END
        FROM bronze_orders WHERE {sql.IS_VALID})
    SELECT event_id, {sql.to_utc("event_time")} AS event_time, order_item_id, customer_id, order_date,
           order_item_quantity, sales, {sql.to_utc("ingestion_time")} AS ingestion_time,
           year(order_date)::INT AS year, month(order_date)::INT AS month, day(order_date)::INT AS day
    FROM offers QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run, offers.ingestion_time) = 1"""


def order_line_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order history, upsert new bronze events, and return the latest record per order line."""
    table = create_empty_lake(spark).order_lines
    history_df = silver_orders(spark, data_dir)
    overwrite_order_lines(history_df, table)
    bronze_df = bronze_orders(spark, data_dir)
    upsert_order_lines(get_new_events(bronze_df, history_df), table)
    lines_df = table.read()
    return lines_df.select(
        "order_item_id",
        "event_id",
        "event_time",
        "customer_id",
        "order_status",
        "sales",
        "outcome",
    )


CURRENT_LINES_SQL = f"""
    WITH {sql.NEW_BRONZE},
    events AS (SELECT *, true AS known FROM silver_orders UNION ALL SELECT *, false FROM fresh)
    SELECT order_item_id, event_id, {sql.to_utc("event_time")} AS event_time, customer_id, order_status, sales,
           CASE WHEN known THEN 'unchanged'
                WHEN bool_or(known) OVER (PARTITION BY order_item_id) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM events WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id ORDER BY events.event_time DESC NULLS LAST, event_id DESC NULLS LAST) = 1"""


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order history in batches, compact it, and report row counts, sales and file counts per partition."""
    lake = create_empty_lake(spark)
    for batch_df in split_into_batches(
        silver_orders(spark, data_dir), F.col("ingestion_time"), 4
    ):
        lake.silver.append(to_silver_rows(batch_df))
    file_counts_df = compact_silver(lake)
    by_partition = lake.silver.read().groupBy(*DATE_PARTITION_COLUMNS)
    totals_df = by_partition.agg(
        F.count("*").alias("line_count"), F.sum("sales").alias("total_sales")
    )
    return null_safe_join(totals_df, file_counts_df, DATE_PARTITION_COLUMNS, "inner")


def recent_sales_read(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Store the order history by date, and report sales per market for the latest ``days`` using partition pruning."""
    return recent_sales(_create_lake_with_history(spark, data_dir), days)


RECENT_SALES_SQL = """
    SELECT order_date, market, count(*) AS line_count, sum(sales::DOUBLE) AS total_sales,
           avg(product_price::DOUBLE) AS avg_product_price
    FROM silver_orders WHERE order_date > (SELECT max(order_date) FROM silver_orders) - 30 GROUP BY ALL"""
