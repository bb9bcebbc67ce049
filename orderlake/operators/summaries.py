"""Gold summary tables. Each aggregation supports both batch and streaming DataFrames.

Averages are per order line, are not weighted by quantity, and ignore nulls in the averaged column.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_date, utc_hour

LATE_AFTER_SECONDS = 3600


def daily_sales(lines: DataFrame) -> DataFrame:
    """Compute total sales and average unit price per order date; null dates form their own group."""
    return lines.groupBy("order_date").agg(
        F.sum("sales").alias("total_sales"),
        F.avg("product_price").alias("avg_product_price"),
    )


def customer_sales(lines: DataFrame, *extra_measures: Column) -> DataFrame:
    """Compute total and average sales per customer."""
    return lines.groupBy("customer_id").agg(
        F.sum("sales").alias("total_customer_sales"),
        F.avg("sales").alias("avg_customer_sales"),
        *extra_measures
    )


def customer_activity(lines: DataFrame) -> DataFrame:
    """Compute sales, line count, and first and last order dates per customer."""
    return customer_sales(
        lines,
        F.count("*").alias("line_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).select(
        "customer_id",
        "line_count",
        "total_customer_sales",
        "avg_customer_sales",
        "first_order_date",
        "last_order_date",
    )


def shipping_performance(lines: DataFrame) -> DataFrame:
    """Compute average actual and scheduled shipping days per shipping mode."""
    return lines.groupBy("shipping_mode").agg(
        F.avg("days_for_shipping_real").alias("avg_shipping_days"),
        F.avg("days_for_shipment_scheduled").alias("avg_scheduled_days"),
    )


def sliding_market_sales(
    lines: DataFrame, length: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Aggregate sales per market over sliding event-time windows aligned to midnight UTC."""
    measures = {
        "line_count": F.count("*"),
        "total_sales": F.sum("sales"),
        "avg_sales": F.avg("sales"),
    }
    return (
        lines.groupBy(F.window("event_time", length, slide), "market")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "market",
            *measures
        )
    )


def ingestion_lag(bronze: DataFrame) -> DataFrame:
    """Summarize the lag from event time to ingestion time per ingestion hour, including invalid rows."""
    lag = F.expr("(unix_micros(ingestion_time) - unix_micros(event_time)) / 1e6")
    return bronze.groupBy(utc_hour("ingestion_time").alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("event_time")).alias("untimed_rows"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
        F.count_if(lag > LATE_AFTER_SECONDS).alias("late_rows"),
        F.count_if(lag < 0).alias("early_rows"),
        F.count_if(F.col("order_date") < utc_date("event_time")).alias(
            "backdated_rows"
        ),
    )


@dataclass(frozen=True)
class Summary:
    """A gold table definition: its name, key, input columns and aggregation function.

    ``grows`` is true when key cardinality scales with data volume rather than with time. A streaming
    query then writes only the groups updated by each micro-batch.
    """

    name: str
    key: tuple[str, ...]
    inputs: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]
    grows: bool = False

    def compute(self, df: DataFrame, clock: Column | None = None) -> DataFrame:
        """Aggregate ``df`` and add a ``processed_time`` column."""
        return self.aggregate(df).withColumn(
            "processed_time", F.current_timestamp() if clock is None else clock
        )


SALES_SUMMARY = Summary(
    "sales_summary",
    ("order_date",),
    ("order_date", "sales", "product_price"),
    daily_sales,
)
CUSTOMER_SALES = Summary(
    "customer_sales",
    ("customer_id",),
    ("customer_id", "sales"),
    customer_sales,
    grows=True,
)
SHIPPING_PERFORMANCE = Summary(
    "shipping_performance",
    ("shipping_mode",),
    ("shipping_mode", "days_for_shipping_real", "days_for_shipment_scheduled"),
    shipping_performance,
)
GOLD_SUMMARIES = (SALES_SUMMARY, CUSTOMER_SALES, SHIPPING_PERFORMANCE)

CUSTOMER_ACTIVITY = Summary(
    "customer_activity",
    ("customer_id",),
    ("customer_id", "sales", "order_date"),
    customer_activity,
    grows=True,
)
MARKET_WINDOWS = Summary(
    "market_windows",
    ("window_start", "market"),
    ("event_time", "market", "sales"),
    sliding_market_sales,
)
INGESTION_LAG = Summary(
    "ingestion_lag",
    ("hour_start",),
    ("ingestion_time", "event_time", "order_date"),
    ingestion_lag,
)
