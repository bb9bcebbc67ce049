"""Date and time column expressions, all independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Calendar features of an order line: month (1 to 12) and day of week (Sunday = 1, Saturday = 7).
CALENDAR_FEATURES = {
    "order_month": "month(order_date)",
    "order_dayofweek": "dayofweek(order_date)",
}


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of the named timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate the named timestamp column to the UTC hour."""
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp_col}) / 3600) * 3600)"
    )


def with_date_partitions(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Derive the ``year``, ``month`` and ``day`` partition columns from a date column."""
    return df.withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "day": F.dayofmonth(date_col),
        }
    )


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the month and day of week of ``order_date``."""
    return df.withColumns(
        {name: F.expr(sql) for name, sql in CALENDAR_FEATURES.items()}
    )
