"""Forecasts and customer tiers from the order history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.ml.forecast import forecast_daily_sales, smooth_product_demand
from orderlake.ml.tiers import value_tiers
from orderlake.operators.summaries import customer_sales
from orderlake.queries.dataset import create_empty_lake, silver_orders
from orderlake.streaming.gold import forecast_table, start_live_forecast
from orderlake.streaming.replay import replay_batches
from orderlake.streaming.runner import await_all


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sales four weeks ahead, backtest on the last four weeks, and write the result to gold."""
    table = forecast_table(create_empty_lake(spark))
    table.replace(forecast_daily_sales(silver_orders(spark, data_dir)))
    return table.read()


def market_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sales four weeks ahead per market, using each market's level and weekly seasonality."""
    return forecast_daily_sales(silver_orders(spark, data_dir), by=["market"])


def live_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order history as a stream, refresh the forecast after each batch, and return the final forecast."""
    lake = create_empty_lake(spark)
    history_df = silver_orders(spark, data_dir).select(
        "order_date", "sales", "ingestion_time"
    )
    for _ in replay_batches(history_df, lake.silver.root, F.col("ingestion_time"), 2):
        await_all([start_live_forecast(lake)])
    return forecast_table(lake).read()


def product_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's sales per product and market using Holt's linear exponential smoothing."""
    return smooth_product_demand(silver_orders(spark, data_dir))


PRODUCT_DEMAND_SQL = """
    WITH RECURSIVE
    dated AS (
        SELECT product_card_id, market, date_trunc('week', order_date)::DATE AS monday, sales::DOUBLE AS sales
        FROM silver_orders WHERE order_date IS NOT NULL AND product_card_id IS NOT NULL),
    weekly AS MATERIALIZED (
        SELECT product_card_id, market, ((SELECT max(monday) FROM dated) - monday) // 7 AS weeks_ago, sum(sales) AS y
        FROM dated GROUP BY product_card_id, market, monday),
    smoothed AS (
        SELECT product_card_id, market, max(weeks_ago) AS weeks_ago, 1 AS week_count,
               arg_max(y, weeks_ago) AS final_level, 0::DOUBLE AS final_trend
        FROM weekly GROUP BY 1, 2
        UNION ALL
        SELECT s.product_card_id, s.market, s.weeks_ago - 1, week_count + 1,
               0.3 * coalesce(y, 0) + 0.7 * (final_level + final_trend) AS new_level,
               0.1 * (new_level - final_level) + 0.9 * final_trend
        FROM smoothed s LEFT JOIN weekly w ON w.product_card_id = s.product_card_id
             AND w.market IS NOT DISTINCT FROM s.market AND w.weeks_ago = s.weeks_ago - 1
        WHERE s.weeks_ago > 1)
    SELECT * EXCLUDE (weeks_ago), greatest(final_level + final_trend, 0) AS next_week_sales
    FROM smoothed WHERE weeks_ago = 1"""


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five value tiers by their total and mean sales."""
    return value_tiers(customer_sales(silver_orders(spark, data_dir)))
