"""Sales and shipping reports over the order history."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import sales_reports
from orderlake.queries import common_sql as sql
from orderlake.queries.dataset import silver_orders


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and customer counts at day, month, year and all-time grain in one table."""
    return sales_reports.calendar_rollup(silver_orders(spark, data_dir))


CALENDAR_ROLLUP_SQL = """
    SELECT grain, if(grain <> 'all', year(order_date), NULL)::INT AS year,
           if(grain IN ('day', 'month'), month(order_date), NULL)::INT AS month,
           if(grain = 'day', day(order_date), NULL)::INT AS day,
           count(*) AS line_count, sum(sales::DOUBLE) AS total_sales, avg(product_price::DOUBLE) AS avg_product_price,
           count(DISTINCT customer_id) AS customers
    FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain FROM silver_orders) GROUP BY 1, 2, 3, 4"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines by order, since the gold averages are per line and do not show order value."""
    return sales_reports.order_totals(silver_orders(spark, data_dir))


ORDER_TOTALS_SQL = """
    WITH counted AS (
        FROM silver_orders WHERE order_id IS NOT NULL
        QUALIFY order_item_id IS NULL OR row_number() OVER (
            PARTITION BY order_id, order_item_id ORDER BY event_time DESC NULLS LAST, event_id DESC) = 1)
    SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date, count(*) AS line_count,
           sum(order_item_quantity)::BIGINT AS units, sum(sales::DOUBLE) AS gross_sales,
           coalesce(sum(order_item_discount::DOUBLE) FILTER (NOT isnan(order_item_discount)), 0) AS total_discount
    FROM counted GROUP BY order_id"""


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales seasonality by month and day of week, the model's two calendar features."""
    return sales_reports.seasonality(silver_orders(spark, data_dir))


SEASONALITY_SQL = """
    WITH dated AS (FROM silver_orders WHERE order_date IS NOT NULL)
    SELECT month(order_date)::INT AS order_month, (dayofweek(order_date) + 1)::INT AS order_dayofweek,
           count(*) AS line_count, count(DISTINCT order_date) AS sales_days, sum(sales::DOUBLE) AS total_sales,
           total_sales / sales_days AS avg_daily_sales,
           avg_daily_sales / (SELECT sum(sales::DOUBLE) / count(DISTINCT order_date) FROM dated) AS seasonal_index
    FROM dated GROUP BY 1, 2"""


def sales_by_segment_market_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discounts over a cube of segment, market and shipping mode."""
    return sales_reports.category_cube(silver_orders(spark, data_dir))


CATEGORY_CUBE_SQL = """
    SELECT grouping(customer_segment, market, shipping_mode)::INT AS rolled_up, customer_segment, market, shipping_mode,
           count(*) AS line_count, sum(sales::DOUBLE) AS total_sales, avg(sales::DOUBLE) AS avg_sales,
           avg(order_item_discount_rate::DOUBLE) FILTER (NOT isnan(order_item_discount_rate)) AS avg_discount_rate
    FROM silver_orders GROUP BY CUBE (customer_segment, market, shipping_mode) HAVING count(*) > 0"""


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily sales series per market, with moving averages and running totals."""
    return sales_reports.daily_trend(silver_orders(spark, data_dir))


DAILY_TREND_SQL = """
    WITH dated AS (SELECT market, order_date, sales::DOUBLE AS sales FROM silver_orders WHERE order_date IS NOT NULL),
    calendar AS (SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM dated),
    padding AS (SELECT market, unnest((FROM calendar))::DATE, 0 FROM (SELECT DISTINCT market FROM dated)),
    series AS (
        SELECT market, order_date, sum(sales) AS total_sales FROM (FROM dated UNION ALL FROM padding) GROUP BY ALL)
    SELECT *,
           if(row_number() OVER days >= 7, avg(total_sales) OVER (days ROWS 6 PRECEDING), NULL) AS avg_7_days,
           if(row_number() OVER days >= 28, avg(total_sales) OVER (days ROWS 27 PRECEDING), NULL) AS avg_28_days,
           total_sales / nullif(lag(total_sales, 7) OVER days, 0) AS week_ratio,
           sum(total_sales) OVER (PARTITION BY market, year(order_date) ORDER BY order_date) AS year_to_date
    FROM series WINDOW days AS (PARTITION BY market ORDER BY order_date)"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 customers by sales, and report their share of total sales."""
    return sales_reports.top_customers(silver_orders(spark, data_dir))


TOP_CUSTOMERS_SQL = """
    WITH ranked AS (
        SELECT customer_id,
               (row_number() OVER (ORDER BY round(sum(sales::DOUBLE), 2) DESC, customer_id))::INT AS sales_rank,
               count(*) AS line_count, sum(sales::DOUBLE) AS total_customer_sales,
               avg(sales::DOUBLE) AS avg_customer_sales,
               sum(sales::DOUBLE) / sum(sum(sales::DOUBLE)) OVER () AS sales_share
        FROM silver_orders GROUP BY customer_id)
    SELECT *, sum(sales_share) OVER (ORDER BY sales_rank) AS cumulative_share FROM ranked WHERE sales_rank <= 100"""


def top_products_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-selling products per market and month."""
    return sales_reports.top_products(silver_orders(spark, data_dir))


TOP_PRODUCTS_SQL = """
    WITH products AS (
        SELECT market, date_trunc('month', order_date)::DATE AS month_start, product_card_id,
               max(product_name) AS product_name, sum(sales::DOUBLE) AS total_sales,
               sum(order_item_quantity)::BIGINT AS units
        FROM silver_orders WHERE order_date IS NOT NULL AND product_card_id IS NOT NULL GROUP BY 1, 2, 3)
    SELECT market, month_start, (row_number() OVER best_first)::INT AS sales_rank,
           product_card_id, product_name, total_sales, units
    FROM products
    WINDOW best_first AS (PARTITION BY market, month_start ORDER BY round(total_sales, 2) DESC, product_card_id)
    QUALIFY sales_rank <= 10"""


def late_shipments_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late shipment rates and delays by shipping mode, market and month."""
    return sales_reports.late_shipments(silver_orders(spark, data_dir))


LATE_SHIPMENTS_SQL = """
    SELECT shipping_mode, market, date_trunc('month', order_date)::DATE AS month_start, count(*) AS line_count,
           count(*) FILTER (delay > 0) AS late_lines, late_lines / line_count AS late_share,
           avg(delay) AS avg_delay_days, list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay_days,
           coalesce(sum(sales::DOUBLE) FILTER (delay > 0), 0) AS late_sales
    FROM (SELECT *, days_for_shipping_real::BIGINT - days_for_shipment_scheduled AS delay FROM silver_orders)
    WHERE order_date IS NOT NULL AND delay IS NOT NULL GROUP BY 1, 2, 3"""


def sales_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative sales share by days since the order date, to estimate completeness of recent gold data."""
    return sales_reports.completeness(silver_orders(spark, data_dir))


COMPLETENESS_SQL = f"""
    SELECT market, ({sql.to_utc("event_time")}::DATE - order_date)::INT AS days_after_order, count(*) AS line_count,
           sum(sales::DOUBLE) AS total_sales,
           sum(total_sales) OVER (PARTITION BY market ORDER BY days_after_order)
               / sum(total_sales) OVER (PARTITION BY market) AS known_share
    FROM silver_orders WHERE event_time IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2"""


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts at day, month and all-time grain."""
    return sales_reports.active_customers(silver_orders(spark, data_dir))


def sales_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order line sales quantiles per market and segment, since gold averages hide the distribution."""
    return sales_reports.sales_quantiles(silver_orders(spark, data_dir))
