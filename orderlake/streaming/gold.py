"""Streaming aggregations that maintain the gold tables. There is no watermark, so late rows still update their group."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import utc_hour
from orderlake.ml.forecast import forecast_daily_sales
from orderlake.operators.refine import select_valid_rows
from orderlake.operators.summaries import GOLD_SUMMARIES, INGESTION_LAG, Summary
from orderlake.sources.file_streams import AVAILABLE_NOW, TriggerConfig
from orderlake.sources.lake import Lake
from orderlake.sources.versions import VersionedTable
from orderlake.streaming.first_copies import start_deduplication
from orderlake.streaming.runner import start_all, start_foreach_batch
from orderlake.streaming.sinks import accumulate_totals, upsert_changes


def start_summary(
    summary: Summary,
    lake: Lake,
    trigger: TriggerConfig = AVAILABLE_NOW,
    rows: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain a summary table from the stream ``rows``, which defaults to silver."""
    table = lake.summary(summary)
    checkpoint = lake.checkpoint(summary.name)
    output_mode, handler = (
        ("update", upsert_changes(table))
        if summary.grows
        else ("complete", table.replace)
    )
    summary_df = summary.compute(
        lake.silver.stream(trigger, checkpoint) if rows is None else rows
    )
    return start_foreach_batch(
        summary_df, handler, checkpoint, trigger, output_mode, large_state=summary.grows
    )


def start_gold(
    lake: Lake,
    trigger: TriggerConfig = AVAILABLE_NOW,
    summaries: Sequence[Summary] = GOLD_SUMMARIES,
) -> list[StreamingQuery]:
    """Start one streaming query per summary. Each reads only the two or three silver columns it needs."""
    return start_all(
        partial(start_summary, summary, lake, trigger) for summary in summaries
    )


def start_ingestion_lag(
    lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the hourly summary of publish-to-ingestion lag from bronze."""
    return start_summary(INGESTION_LAG, lake, trigger, lake.stream_bronze())


def hourly_sales_table(lake: Lake) -> VersionedTable:
    return lake.gold("hourly_sales", ["window_start"])


def start_hourly_sales(
    lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Aggregate sales by publish hour directly from bronze, without waiting for silver."""
    update_totals = accumulate_totals(
        hourly_sales_table(lake), {"avg_product_price": "total_price / line_count"}
    )

    def aggregate_batch(events_df: DataFrame, batch_id: int) -> None:
        grouped_by_hour = events_df.filter("event_time IS NOT NULL").groupBy(
            utc_hour("event_time").alias("window_start")
        )
        hourly_totals_df = grouped_by_hour.agg(
            F.count("*").alias("line_count"),
            F.sum("order_item_quantity").alias("units"),
            F.sum("sales").alias("total_sales"),
            F.sum("product_price").alias("total_price"),
        )
        update_totals(hourly_totals_df, batch_id)

    valid_df = select_valid_rows(
        lake.stream_bronze(),
        ("event_time", "order_item_quantity", "sales", "product_price"),
    )
    return start_deduplication(
        valid_df, aggregate_batch, lake.checkpoint("hourly_sales"), trigger
    )


def forecast_table(lake: Lake) -> VersionedTable:
    return lake.gold("daily_sales_forecast")


def start_live_forecast(
    lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Refresh the daily sales forecast from running daily totals after each silver micro-batch."""
    table = forecast_table(lake)
    checkpoint = lake.checkpoint("daily_sales_forecast")

    def refresh_forecast(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(forecast_daily_sales(batch_df), batch_id)

    daily_totals_df = (
        lake.silver.stream(trigger, checkpoint)
        .groupBy("order_date")
        .agg(F.sum("sales").alias("sales"))
    )
    return start_foreach_batch(
        daily_totals_df, refresh_forecast, checkpoint, trigger, mode="complete"
    )
