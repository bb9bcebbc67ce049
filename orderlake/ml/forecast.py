"""Sales forecasts. Order lines are first aggregated into time series, whose length is bounded by the date range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.keyed import null_safe_join
from orderlake.session import materialize

HORIZON_DAYS = 28


def forecast_daily_sales(
    lines: DataFrame, by: Sequence[str] = (), horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily sales for the next ``horizon`` days and backtest on the last ``horizon`` observed days.

    The forecast is the mean of the ``horizon`` days before each phase (``flat_forecast``) times a
    learned weekday factor. Each ``by`` group gets its own series over the date range of the whole
    input. Returns no rows if that range is shorter than three horizons.
    """
    dated = lines.filter("order_date IS NOT NULL")
    daily = materialize(
        dated.groupBy(*by, "order_date").agg(F.sum("sales").alias("sales"))
    )
    date_range = daily.selectExpr(
        "struct(min(order_date) AS first_day, max(order_date) AS last_day)"
    ).scalar()
    groups = (
        daily.groupBy(*by)
        .count()
        .select(*by, date_range.alias("span"))
        .select(*by, "span.*")
    )
    phases = groups.filter(
        f"datediff(last_day, first_day) + 1 >= {3 * horizon}"
    ).selectExpr(
        "*",
        f"stack(2, 'backtest', last_day + 1 - {horizon}, 'future', last_day + 1) AS (phase, start)",
    )
    date_spine = phases.selectExpr(
        "*", f"explode(sequence(first_day, start + {horizon - 1})) AS order_date"
    )
    series = null_safe_join(date_spine, daily, [*by, "order_date"], "left").selectExpr(
        *by,
        "phase",
        "order_date AS forecast_date",
        "datediff(order_date, start) AS ahead",
        "CASE WHEN order_date <= last_day THEN coalesce(sales, 0) END AS actual_sales",
        "CASE WHEN order_date < start THEN coalesce(sales, 0) END AS known_sales",
    )
    level = F.avg(F.when(F.col("ahead") >= -horizon, F.col("known_sales"))).over(
        Window.partitionBy(*by, "phase")
    )
    return (
        _with_weekday_factor(series.withColumn("flat_forecast", level), (*by, "phase"))
        .filter("ahead >= 0")
        .selectExpr(
            *by,
            "forecast_date",
            "phase",
            "actual_sales",
            "flat_forecast",
            "flat_forecast * factor forecast",
        )
    )


def _with_weekday_factor(series: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add a seasonal factor: each weekday's mean ratio to its weekly average, over complete weeks before the phase.

    Factors are shrunk towards 1 by the fraction of their variance attributable to noise, so
    a sparse series without weekly seasonality gets the flat forecast.
    """
    phase_window = Window.partitionBy(*partition_cols)
    week_window = Window.partitionBy(*partition_cols, F.floor(F.col("ahead") / 7))
    weekday_window = Window.partitionBy(*partition_cols, F.dayofweek("forecast_date"))
    ratio = F.try_divide("known_sales", F.avg("known_sales").over(week_window))
    noise_var = F.avg(F.pow(F.col("lift") - F.col("usual_lift"), 2)).over(
        phase_window
    ) / F.greatest(F.count("lift").over(phase_window) / 7 - 1, F.lit(1))
    weight = F.greatest(
        1 - F.try_divide(noise_var, F.avg(F.pow("usual_lift", 2)).over(phase_window)),
        F.lit(0.0),
    )
    return (
        series.withColumn(
            "lift", F.when(F.count("known_sales").over(week_window) == 7, ratio - 1)
        )
        .withColumn(
            "usual_lift", F.coalesce(F.avg("lift").over(weekday_window), F.lit(0.0))
        )
        .withColumn("factor", 1 + weight * F.col("usual_lift"))
    )


def smooth_product_demand(
    lines: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Forecast next week's sales per product and market using Holt's linear exponential smoothing.

    Weeks start on Monday, and the latest week is excluded as incomplete. Each series starts at its own
    first week, and weeks without sales are filled with 0.
    """
    weekly = materialize(
        lines.filter("order_date IS NOT NULL AND product_card_id IS NOT NULL")
        .groupBy(
            "product_card_id", "market", F.trunc("order_date", "week").alias("monday")
        )
        .agg(F.sum("sales").alias("sales"))
    )
    # Offset 0 is the latest, incomplete week.
    week_offset = (F.datediff("monday", weekly.agg(F.max("monday")).scalar()) / 7).cast(
        "int"
    )
    points = (
        weekly.withColumn("week", week_offset)
        .filter("week < 0")
        .groupBy("product_card_id", "market")
        .agg(F.sort_array(F.collect_list(F.struct("week", "sales"))).alias("points"))
    )
    zero_filled = """flatten(transform(points, (point, at) -> array_prepend(
        array_repeat(0D, coalesce(get(points, at + 1).week, 0) - point.week - 1), point.sales)))"""
    new_level = (
        f"{level_weight}D * sales + (1 - {level_weight}D) * (was.level + was.trend)"
    )
    new_trend = f"{trend_weight}D * ({new_level} - was.level) + (1 - {trend_weight}D) * was.trend"
    smoothed = f"""aggregate(
        slice(series, 2, size(series)),
        struct(series[0] AS level, 0D AS trend),
        (was, sales) -> struct({new_level} AS level, {new_trend} AS trend))"""
    return (
        points.withColumn("series", F.expr(zero_filled))
        .withColumn("final", F.expr(smoothed))
        .selectExpr(
            "product_card_id",
            "market",
            "size(series) AS week_count",
            "final.level AS final_level",
            "final.trend AS final_trend",
            "greatest(final.level + final.trend, 0D) AS next_week_sales",
        )
    )
