"""Rebuild gold tables in batch and reconcile totals across layers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.values import nan_to_null
from orderlake.ml.features import LABEL, MODEL_INPUTS
from orderlake.operators.refine import is_valid, validate_and_deduplicate
from orderlake.operators.summaries import CUSTOMER_SALES, SALES_SUMMARY, Summary
from orderlake.session import materialize
from orderlake.sources.lake import ORDER_TABLE, Lake
from orderlake.sources.versions import VersionedTable

# Columns of the order-level gold table: ids, model inputs and the label. Personal fields are excluded.
ORDER_TABLE_COLUMNS = (
    "event_id",
    "order_id",
    "order_item_id",
    "customer_id",
    *MODEL_INPUTS,
    LABEL,
)

# Well above the floating-point error caused by summing the same doubles in a different order.
RELATIVE_TOLERANCE = 1e-11


class ReconciliationError(RuntimeError):
    """Raised when sales are lost or double-counted between silver and gold."""


def rebuild_summary(
    summary: Summary, lake: Lake, events: DataFrame | None = None
) -> VersionedTable:
    """Overwrite a gold summary from cleaned ``events`` (default: all of bronze), reading only required columns."""
    table = lake.summary(summary)
    table.replace(
        summary.compute(
            validate_and_deduplicate(lake.read_bronze(), summary.inputs)
            if events is None
            else events
        )
    )
    return table


def build_order_table(lake: Lake, events: DataFrame | None = None) -> VersionedTable:
    """Overwrite the order-level gold table from cleaned ``events`` (default: all of bronze)."""
    table = lake.gold(ORDER_TABLE)
    table.replace(
        validate_and_deduplicate(lake.read_bronze(), ORDER_TABLE_COLUMNS)
        if events is None
        else events[[*ORDER_TABLE_COLUMNS]]
    )
    return table


def reconcile(lake: Lake) -> DataFrame:
    """Return the row count and total sales of each stored layer. Raise if silver and gold totals differ."""
    valid_sales = F.when(is_valid(), F.col("sales"))
    stages = lake.read_bronze().agg(
        F.array(
            _stage_metrics("bronze", F.lit(1), nan_to_null("sales")),
            _stage_metrics("valid", valid_sales, valid_sales),
        )
    )
    stage_tables = {
        "silver": (lake.silver.read(), "sales"),
        SALES_SUMMARY.name: (lake.read_summary(SALES_SUMMARY), "total_sales"),
        CUSTOMER_SALES.name: (
            lake.read_summary(CUSTOMER_SALES),
            "total_customer_sales",
        ),
    }
    for stage, (table, sales_column) in stage_tables.items():
        stages = stages.union(
            table.agg(F.array(_stage_metrics(stage, F.lit(1), F.col(sales_column))))
        )
    metrics = materialize(stages.toDF("figures").select(F.inline("figures")))
    _check_totals_match(
        {
            row.stage: row.total_sales
            for row in metrics.collect()
            if row.stage in stage_tables
        }
    )
    return metrics


def _stage_metrics(stage: str, count_expr: Column, sales_expr: Column) -> Column:
    total = F.coalesce(F.sum(sales_expr), F.lit(0.0))
    return F.struct(
        F.lit(stage).alias("stage"),
        F.count(count_expr).alias("row_count"),
        total.alias("total_sales"),
    )


def _check_totals_match(totals: dict[str, float]) -> None:
    def count_matches(total: float) -> int:
        return sum(
            math.isclose(total, other, rel_tol=RELATIVE_TOLERANCE)
            for other in totals.values()
        )

    if mismatched_stages := [
        stage for stage, total in totals.items() if count_matches(total) <= 1
    ]:
        raise ReconciliationError(
            f"Total sales of {' and '.join(mismatched_stages)} match no other stage: {totals}"
        )
