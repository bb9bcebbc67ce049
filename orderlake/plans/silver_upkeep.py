"""Partition-level jobs on the silver table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.keyed import null_safe_join
from orderlake.schema import DATE_PARTITION_COLUMNS
from orderlake.sources.dated import TARGET_FILE_BYTES
from orderlake.sources.lake import Lake


def compact_silver(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact silver's small files and return each partition's file count before and after."""
    counts_before = (
        lake.silver.files()
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(F.count("*").alias("files_before"))
    )
    lake.silver.compact(target_bytes)
    counts_after = (
        lake.silver.files()
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(F.count("*").alias("files_after"))
    )
    return null_safe_join(counts_before, counts_after, DATE_PARTITION_COLUMNS, "inner")


def recent_sales(lake: Lake, days: int = 30) -> DataFrame:
    """Return sales per day and market for silver's latest ``days`` calendar days, pruning older partitions."""
    last_day = lake.silver.latest_day()
    dates = (
        [
            last_day - timedelta(offset)
            for offset in range(min(days, last_day.toordinal()))
        ]
        if last_day
        else []
    )
    return (
        lake.silver.read(dates)
        .groupBy("order_date", "market")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sales").alias("total_sales"),
            F.avg("product_price").alias("avg_product_price"),
        )
    )
