"""Audits of the bronze and silver tables."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import audits
from orderlake.queries import common_sql as sql
from orderlake.queries.dataset import bronze_orders, silver_orders


def validation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per ingestion day by outcome: invalid, duplicate or kept."""
    return audits.validation_funnel(bronze_orders(spark, data_dir))


VALIDATION_FUNNEL_SQL = f"""
    WITH judged AS (
        SELECT *, {sql.IS_VALID} AS ok,
               row_number() OVER (PARTITION BY event_id, {sql.IS_VALID} ORDER BY ingestion_time) AS copy_no
        FROM bronze_orders)
    SELECT {sql.to_utc("ingestion_time")}::DATE AS ingestion_date, count(*) AS received_rows,
           count(*) FILTER (customer_id IS NULL) AS no_customer,
           count(*) FILTER (sales IS NULL OR isnan(sales) OR sales <= 0) AS bad_sales,
           count(*) FILTER (product_price IS NULL OR isnan(product_price) OR product_price <= 0) AS bad_price,
           count(*) FILTER (order_item_quantity IS NULL OR order_item_quantity <= 0) AS bad_quantity,
           count(*) FILTER (NOT ok) AS invalid_rows,
           count(*) FILTER (ok AND copy_no > 1) AS duplicate_rows,
           count(*) FILTER (ok AND copy_no = 1) AS kept_rows
    FROM judged GROUP BY ingestion_date"""


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List redelivered events and show where deduplication loses information."""
    return audits.duplicate_events(bronze_orders(spark, data_dir))


DUPLICATE_EVENTS_SQL = f"""
    SELECT event_id, count(*) AS copies, count(*) FILTER ({sql.IS_VALID}) AS valid_copies,
           count(DISTINCT ingestion_time) AS batches, count(DISTINCT (event_time, {sql.ORDER_LIST})) AS versions,
           {sql.to_utc("min(ingestion_time)")} AS first_ingested, {sql.to_utc("max(ingestion_time)")} AS last_ingested
    FROM bronze_orders WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""


def replayed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver order lines with multiple event ids, and the amount by which they overstate sales."""
    return audits.replayed_lines(silver_orders(spark, data_dir))


REPLAYED_LINES_SQL = """
    WITH events AS (
        SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY event_time NULLS LAST, event_id) AS event_no
        FROM silver_orders WHERE order_item_id IS NOT NULL)
    SELECT order_item_id, count(*) AS event_count, min(event_id) FILTER (event_no = 1) AS original_event_id,
           min(order_date) FILTER (event_no = 1) AS order_date,
           sum(sales::DOUBLE) FILTER (event_no > 1) AS excess_sales, count(DISTINCT order_status) AS status_count
    FROM events GROUP BY order_item_id HAVING count(*) > 1"""


def order_line_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid order lines with inconsistent amounts, ids or shipping fields."""
    return audits.line_consistency(silver_orders(spark, data_dir))


LINE_CONSISTENCY_SQL = """
    WITH gaps AS (
        SELECT unnest(['sales', 'total', 'customer', 'shipping_days', 'late_flag']) AS check_name,
               unnest([sales::DOUBLE - product_price::DOUBLE * order_item_quantity,
                       order_item_total::DOUBLE - (sales::DOUBLE - order_item_discount::DOUBLE),
                       (customer_id <> order_customer_id)::DOUBLE,
                       (shipping_date - order_date) - days_for_shipping_real,
                       late_delivery_risk::DOUBLE - (days_for_shipping_real > days_for_shipment_scheduled)::INT]) AS gap
        FROM silver_orders)
    SELECT check_name, count(*) FILTER (abs(gap) <= 0.015) AS passed_rows,
           count(*) FILTER (isfinite(gap) AND abs(gap) > 0.015) AS failed_rows,
           count(*) FILTER (gap IS NULL OR NOT isfinite(gap)) AS skipped_rows
    FROM gaps GROUP BY check_name"""


def heavy_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with at least 1% of bronze rows. These hot keys skew operations keyed by customer."""
    return audits.heavy_customers(bronze_orders(spark, data_dir))


HEAVY_CUSTOMERS_SQL = """
    SELECT customer_id, count(*) AS approx_rows, (SELECT count(customer_id) FROM bronze_orders) AS total_rows
    FROM bronze_orders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING 100 * approx_rows >= total_rows"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event columns for nulls, NaN and cardinality to detect upstream data quality issues."""
    return audits.column_profile(bronze_orders(spark, data_dir))
