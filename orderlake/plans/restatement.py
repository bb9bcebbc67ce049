"""Merge late-arriving events into the stored daily summary, recomputing only the days that changed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.keyed import null_safe_anti_join, null_safe_join
from orderlake.operators.refine import EVENT_KEY, get_new_events
from orderlake.operators.summaries import SALES_SUMMARY
from orderlake.session import materialize
from orderlake.sources.appended import AppendTable
from orderlake.sources.lake import Lake
from orderlake.sources.versions import VersionedTable

_LEDGER_SCHEMA = "event_id string, order_date date, sales float, product_price float, restatement int"


def restate_daily_sales(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Update ``sales_summary`` from silver plus bronze events missing from it; return the days with new late events.

    Each late event is first appended once to a ledger. A day is then recomputed from its silver partition and the
    ledger rows not yet in silver if either row count has changed since the last restatement. The result matches
    a full rebuild even if silver has advanced, the input is replayed or a previous run was interrupted.
    """
    summary_table = lake.summary(SALES_SUMMARY)
    silver = lake.silver.read()
    if not summary_table.exists():
        summary_table.replace(SALES_SUMMARY.compute(silver))
    counts_table = lake.report("restated_days")
    restatement_id = (counts_table.last_batch_id() or 0) + 1
    ledger = AppendTable(counts_table.root / "_ledger", _LEDGER_SCHEMA, EVENT_KEY)
    ledger.append_missing(
        get_new_events(bronze, silver, SALES_SUMMARY.inputs).withColumn(
            "restatement", F.lit(restatement_id)
        )
    )

    pending = materialize(null_safe_anti_join(ledger.read(), silver, EVENT_KEY))
    counts = materialize(_line_counts(silver, pending))
    changed_days = [
        row.order_date
        for row in _find_changed_days(counts, counts_table, summary_table).collect()
    ]
    lines = (
        lake.silver.read(changed_days)
        .select(*SALES_SUMMARY.inputs)
        .union(pending.select(*SALES_SUMMARY.inputs))
    )
    old_summary = summary_table.read()
    if changed_days:
        summary_table.replace(
            old_summary.filter(~_order_date_in(changed_days)).unionByName(
                SALES_SUMMARY.compute(lines.filter(_order_date_in(changed_days)))
            )
        )
    counts_table.replace(
        counts.withColumn("summary_version", F.lit(summary_table.latest().name)),
        batch_id=restatement_id,
    )

    added_counts = (
        pending.filter(F.col("restatement") == restatement_id)
        .groupBy("order_date")
        .agg(F.count("*").alias("added_lines"))
    )
    with_old_totals = null_safe_join(
        added_counts,
        old_summary.selectExpr("order_date", "total_sales AS old_total_sales"),
        summary_table.key,
        "left",
    )
    return null_safe_join(
        with_old_totals,
        summary_table.read().drop("processed_time"),
        summary_table.key,
        "inner",
    )


def _line_counts(silver: DataFrame, pending: DataFrame) -> DataFrame:
    lines = silver.selectExpr("order_date", "true AS in_silver").union(
        pending.selectExpr("order_date", "false")
    )
    return lines.groupBy("order_date").agg(
        F.count_if("in_silver").alias("silver_lines"), F.count("*").alias("lines")
    )


def _find_changed_days(
    counts: DataFrame, counts_table: VersionedTable, summary_table: VersionedTable
) -> DataFrame:
    """Return days whose counts changed since the last restatement, or all days if another job rewrote the summary."""
    days = (
        counts.select("order_date")
        .union(summary_table.read().select("order_date"))
        .distinct()
    )
    if not counts_table.exists():
        return days
    old_counts = (
        counts_table.read()
        .filter(F.col("summary_version") == summary_table.latest().name)
        .select(*counts.columns)
    )
    return days.subtract(counts.intersect(old_counts).select("order_date"))


def _order_date_in(days: list) -> Column:
    return F.coalesce(
        F.col("order_date").isin([day for day in days if day]), F.lit(False)
    ) | (F.isnull("order_date") & F.lit(None in days))
