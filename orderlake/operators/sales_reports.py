"""Sales reports built from silver order lines.

Every report aggregates the lines first, so windows and subtotals run only on pre-aggregated
rows: days, products or category values. An aggregate that is needed more than once is
materialized to avoid rescanning the lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import (
    CALENDAR_FEATURES,
    utc_date,
    with_calendar_features,
)
from orderlake.functions.values import nan_to_null
from orderlake.operators.audits import SKETCH_BITS
from orderlake.operators.keyed import null_safe_join, last_per_key
from orderlake.operators.refine import recency_order
from orderlake.operators.summaries import customer_sales
from orderlake.schema import CATEGORY_COLUMNS
from orderlake.session import materialize

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
PERCENTILE_ACCURACY = 5000


def _with_month_start(lines: DataFrame) -> DataFrame:
    return lines.filter("order_date IS NOT NULL").withColumn(
        "month_start", F.trunc("order_date", "month")
    )


def calendar_rollup(lines: DataFrame) -> DataFrame:
    """Roll up sales and distinct customer counts by day, month, year and all time."""
    customer_days = lines.groupBy("order_date", "customer_id").agg(
        F.count("*").alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("product_price").alias("prices"),
    )
    calendar = customer_days.selectExpr(
        "*", "year(order_date) year", "month(order_date) month", "day(order_date) day"
    )
    periods = calendar.rollup("year", "month", "day").agg(
        F.expr(
            "elt(bit_count(grouping_id()) + 1, 'day', 'month', 'year', 'all') AS grain"
        ),
        F.sum("lines").alias("line_count"),
        F.sum("sales").alias("total_sales"),
        (F.sum("prices") / F.sum("lines")).alias("avg_product_price"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return periods.selectExpr("grain", "* EXCEPT (grain)")


def order_totals(lines: DataFrame) -> DataFrame:
    """Compute totals per order, deduplicating replayed lines to their latest event."""
    events = lines.filter("order_id IS NOT NULL").select(
        "order_id",
        "order_item_id",
        F.when(F.isnull("order_item_id"), F.col("event_id")).alias("unnumbered_line"),
        *(
            "event_time",
            "event_id",
            "customer_id",
            "order_date",
            "order_item_quantity",
            "sales",
            "order_item_discount",
        ),
    )
    latest_lines = last_per_key(
        events, ["order_id", "order_item_id", "unnumbered_line"], recency_order()
    )
    return latest_lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.count("*").alias("line_count"),
        F.sum("order_item_quantity").alias("units"),
        F.sum("sales").alias("gross_sales"),
        F.coalesce(F.sum(nan_to_null("order_item_discount")), F.lit(0.0)).alias(
            "total_discount"
        ),
    )


def seasonality(lines: DataFrame) -> DataFrame:
    """Compute average daily sales per month and weekday, and the ratio to the average over all days with sales."""
    daily_totals = materialize(
        _with_month_start(lines)
        .groupBy("order_date")
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
    )
    stats = (
        with_calendar_features(daily_totals)
        .groupBy(*CALENDAR_FEATURES)
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("sales_days"),
            F.sum("sales").alias("total_sales"),
            F.avg("sales").alias("avg_daily_sales"),
        )
    )
    return stats.withColumn(
        "seasonal_index",
        F.try_divide("avg_daily_sales", daily_totals.agg(F.avg("sales")).scalar()),
    )


def category_cube(lines: DataFrame) -> DataFrame:
    """Aggregate sales and discounts over a cube of segment, market and shipping mode.

    The bits of ``rolled_up`` (4, 2 and 1, respectively) mark the dimensions that are rolled up.
    """
    discount_rate = nan_to_null("order_item_discount_rate")
    category_totals = lines.groupBy(*CATEGORY_COLUMNS).agg(
        F.count("*").alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum(discount_rate).alias("rates"),
        F.count(discount_rate).alias("rated_lines"),
    )
    subtotals = category_totals.cube(*CATEGORY_COLUMNS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("lines").alias("line_count"),
        F.sum("sales").alias("total_sales"),
        (F.sum("sales") / F.sum("lines")).alias("avg_sales"),
        F.try_divide(F.sum("rates"), F.sum("rated_lines")).alias("avg_discount_rate"),
    )
    return subtotals.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def daily_trend(lines: DataFrame) -> DataFrame:
    """Compute zero-filled daily sales per market with moving averages, week-over-week ratio and year-to-date total."""
    daily = materialize(
        _with_month_start(lines)
        .groupBy("market", "order_date")
        .agg(F.sum("sales").alias("total_sales"))
    )
    date_range = daily.agg(
        F.sequence(F.min("order_date"), F.max("order_date"))
    ).scalar()
    date_spine = daily.select("market").distinct().withColumn("days", date_range)
    date_spine = date_spine.select("market", F.explode("days").alias("order_date"))
    series = null_safe_join(date_spine, daily, ["market", "order_date"], "left").fillna(
        0.0, ["total_sales"]
    )

    date_window = Window.partitionBy("market").orderBy("order_date")
    ytd_window = Window.partitionBy("market", F.year("order_date")).orderBy(
        "order_date"
    )
    moving_averages = {
        f"avg_{days}_days": F.when(
            F.row_number().over(date_window) >= days,
            F.avg("total_sales").over(date_window.rowsBetween(1 - days, 0)),
        )
        for days in (7, 28)
    }
    return series.withColumns(
        {
            **moving_averages,
            "week_ratio": F.try_divide(
                "total_sales", F.lag("total_sales", 7).over(date_window)
            ),
            "year_to_date": F.sum("total_sales").over(ytd_window),
        }
    )


def top_customers(lines: DataFrame, count: int = 100) -> DataFrame:
    """Return the top ``count`` customers by sales rounded to the cent, with their share of total sales."""
    sort_order = (F.round("total_customer_sales", 2).desc(), "customer_id")
    customers = customer_sales(lines, F.count("*").alias("line_count"))
    top_n = customers.orderBy(*sort_order).limit(count)
    rank_window = Window.orderBy(*sort_order)
    share = F.try_divide("total_customer_sales", lines.agg(F.sum("sales")).scalar())
    return top_n.withColumn("sales_share", share).select(
        "customer_id",
        F.row_number().over(rank_window).alias("sales_rank"),
        "line_count",
        "total_customer_sales",
        "avg_customer_sales",
        "sales_share",
        F.sum("sales_share").over(rank_window).alias("cumulative_share"),
    )


def top_products(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by sales for each market and month."""
    group_columns = ("market", "month_start", "product_card_id")
    # Grouping by product name lets the full scan use a hash aggregate rather than a sort aggregate.
    products = (
        _with_month_start(lines)
        .filter("product_card_id IS NOT NULL")
        .groupBy(*group_columns, "product_name")
        .agg(F.sum("sales").alias("sales"), F.sum("order_item_quantity").alias("units"))
        .groupBy(*group_columns)
        .agg(
            F.max("product_name").alias("product_name"),
            F.sum("sales").alias("total_sales"),
            F.sum("units").alias("units"),
        )
    )
    rank_window = Window.partitionBy("market", "month_start").orderBy(
        F.round("total_sales", 2).desc(), "product_card_id"
    )
    return (
        products.withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= count)
        .select(
            "market",
            "month_start",
            "sales_rank",
            "product_card_id",
            "product_name",
            "total_sales",
            "units",
        )
    )


def late_shipments(lines: DataFrame) -> DataFrame:
    """Compute the late shipment rate and delay statistics per shipping mode, market and month.

    The 90th percentile is exact. It is computed from a histogram of whole-day delays rather than by sorting lines.
    """
    group_columns = ("shipping_mode", "market", "month_start")
    histogram = (
        _with_month_start(lines)
        .filter(
            "days_for_shipping_real IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL"
        )
        .groupBy(
            *group_columns,
            F.expr(
                "bigint(days_for_shipping_real) - days_for_shipment_scheduled AS delay"
            ),
        )
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
    )
    window = Window.partitionBy(*group_columns)
    cumulative_histogram = histogram.withColumns(
        {
            "up_to_here": F.sum("lines").over(window.orderBy("delay")),
            "all_lines": F.sum("lines").over(window),
        }
    )
    return cumulative_histogram.groupBy(*group_columns).agg(
        F.expr("sum(lines) AS line_count"),
        F.expr("sum(if(delay > 0, lines, 0)) AS late_lines"),
        F.expr("sum(if(delay > 0, lines, 0)) / sum(lines) AS late_share"),
        F.expr("sum(double(delay) * lines) / sum(lines) AS avg_delay_days"),
        F.expr(
            "min(delay) FILTER (WHERE 10 * up_to_here >= 9 * all_lines) AS p90_delay_days"
        ),
        F.expr("sum(if(delay > 0, sales, 0)) AS late_sales"),
    )


def completeness(lines: DataFrame) -> DataFrame:
    """Compute each market's cumulative share of published sales by number of days since the order date."""
    delays = (
        lines.groupBy(
            "market",
            F.datediff(utc_date("event_time"), "order_date").alias("days_after_order"),
        )
        .agg(F.count("*").alias("line_count"), F.sum("sales").alias("total_sales"))
        .filter("days_after_order IS NOT NULL")
    )
    market_window = Window.partitionBy("market")
    cumulative_sales = F.sum("total_sales").over(
        market_window.orderBy("days_after_order")
    )
    return delays.withColumn(
        "known_share",
        F.try_divide(cumulative_sales, F.sum("total_sales").over(market_window)),
    )


def active_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct customer and order counts per day, month and all time.

    HyperLogLog sketches are built once per day and merged for the longer periods.
    """
    daily_sketches = (
        _with_month_start(lines)
        .groupBy("month_start", "order_date")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        )
    )
    periods = daily_sketches.rollup("month_start", "order_date").agg(
        F.expr("elt(bit_count(grouping_id()) + 1, 'day', 'month', 'all') AS grain"),
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    )
    return periods.selectExpr(
        "grain",
        "coalesce(order_date, month_start) AS period_start",
        "line_count",
        "approx_customers",
        "approx_orders",
    )


def sales_quantiles(lines: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and approximate percentiles of line sales per market and segment."""
    sales = F.col("sales").cast("double")
    stats = lines.groupBy("market", "customer_segment").agg(
        F.count("*").alias("line_count"),
        F.min(sales).alias("min_sales"),
        F.max(sales).alias("max_sales"),
        F.percentile_approx(
            sales, list(PERCENTILES.values()), PERCENTILE_ACCURACY
        ).alias("found"),
    )
    return stats.selectExpr(
        "* EXCEPT (found)",
        *(f"found[{i}] AS {name}" for i, name in enumerate(PERCENTILES)),
    )
