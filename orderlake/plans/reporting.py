"""Registry of named reports that run on a lake's tables."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderlake.ml import diagnostics, forecast, selection, tiers
from orderlake.operators import audits, sales_reports, topic_health
from orderlake.operators.summaries import CUSTOMER_SALES
from orderlake.sources.lake import Lake
from orderlake.sources.topics import Topic
from orderlake.sources.versions import VersionedTable


class Report(NamedTuple):
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ("silver",)


REPORTS = {
    "field_errors": Report(topic_health.field_errors, ("topic",)),
    "schema_drift": Report(topic_health.schema_drift, ("topic",)),
    "key_audit": Report(topic_health.key_audit, ("topic",)),
    "partition_load": Report(topic_health.partition_load, ("topic",)),
    "validation_funnel": Report(audits.validation_funnel, ("bronze",)),
    "duplicate_events": Report(audits.duplicate_events, ("bronze",)),
    "column_profile": Report(audits.column_profile, ("bronze",)),
    "heavy_customers": Report(audits.heavy_customers, ("bronze",)),
    "replayed_lines": Report(audits.replayed_lines),
    "line_consistency": Report(audits.line_consistency),
    "calendar_rollup": Report(sales_reports.calendar_rollup),
    "order_totals": Report(sales_reports.order_totals),
    "seasonality": Report(sales_reports.seasonality),
    "category_cube": Report(sales_reports.category_cube),
    "daily_trend": Report(sales_reports.daily_trend),
    "top_customers": Report(sales_reports.top_customers),
    "top_products": Report(sales_reports.top_products),
    "late_shipments": Report(sales_reports.late_shipments),
    "completeness": Report(sales_reports.completeness),
    "active_customers": Report(sales_reports.active_customers),
    "sales_quantiles": Report(sales_reports.sales_quantiles),
    "baseline_errors": Report(diagnostics.baseline_errors),
    "feature_correlations": Report(diagnostics.feature_correlations),
    "category_drift": Report(diagnostics.category_drift, ("silver", "bronze")),
    "monthly_backtest": Report(selection.backtest_by_month),
    "regressor_comparison": Report(selection.compare_regressors),
    "daily_forecast": Report(forecast.forecast_daily_sales),
    "market_forecast": Report(partial(forecast.forecast_daily_sales, by=["market"])),
    "product_demand": Report(forecast.smooth_product_demand),
    "customer_tiers": Report(tiers.value_tiers, ("customers",)),
}


def run_report(name: str, lake: Lake, topic: Topic) -> VersionedTable:
    """Compute a report from the lake's current state and write it to ``reports/<name>``."""
    readers = {
        "topic": topic.read,
        "bronze": lake.read_bronze,
        "silver": lake.silver.read,
        "customers": lake.summary(CUSTOMER_SALES).read,
    }
    report, table = REPORTS[name], lake.report(name)
    table.replace(report.compute(*(readers[source]() for source in report.inputs)))
    return table
