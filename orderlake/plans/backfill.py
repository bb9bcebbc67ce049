"""Idempotent batch jobs that append to order tables without streaming state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.ids import content_id
from orderlake.operators.refine import (
    is_valid,
    validate_and_deduplicate,
    to_silver_rows,
)
from orderlake.plans.publishing import read_export_lines
from orderlake.schema import ORDER_COLUMNS
from orderlake.session import cached, materialize
from orderlake.sources.appended import epoch_from_path
from orderlake.sources.exports import Exports
from orderlake.sources.lake import Lake


def load_exports(
    exports: Exports, lake: Lake, exclude_columns: Sequence[str] = ()
) -> DataFrame:
    """Load valid order lines directly into silver and return the input's ``valid_records`` count per day.

    Event ids are derived from line content, so duplicate records, resent files and reruns
    add no rows. Columns in ``exclude_columns`` are not stored.
    """
    with cached(_deduplicate_valid_lines(read_export_lines(exports, lake))) as lines:
        now = F.current_timestamp()
        events = lines.withColumns({"event_time": now, "ingestion_time": now}).drop(
            *exclude_columns
        )
        lake.silver.append_missing(to_silver_rows(events))
        return materialize(
            lines.groupBy("order_date").agg(F.sum("records").alias("valid_records"))
        )


def _deduplicate_valid_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate valid order lines by content id, counting each line's occurrences in ``records``."""
    return (
        lines.filter(is_valid())
        .groupBy(content_id().alias("event_id"))
        .agg(
            F.expr(f"first(struct({', '.join(ORDER_COLUMNS)})) AS line"),
            F.count("*").alias("records"),
        )
        .select("event_id", "line.*", "records")
    )


def merge_into_silver(
    bronze: DataFrame, lake: Lake, exclude_columns: Sequence[str] = ()
) -> DataFrame:
    """Append bronze events missing from silver as new files and return the appended rows as stored."""
    last_epoch = max(lake.silver.epochs(), default=0)
    lake.silver.append_missing(
        to_silver_rows(validate_and_deduplicate(bronze).drop(*exclude_columns))
    )
    return lake.silver.read_after(last_epoch).filter(
        epoch_from_path(F.col("_metadata.file_path")) > last_epoch
    )
