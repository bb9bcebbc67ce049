"""Bronze-to-silver transformations: validate order lines and deduplicate them by event id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import with_date_partitions
from orderlake.operators.keyed import (
    null_safe_anti_join,
    first_per_key,
    last_per_key,
    split_by_key_uniqueness,
)
from orderlake.schema import LINE_COLUMNS

EVENT_KEY = ("event_id",)
LINE_KEY = ("order_item_id",)

# Conditions a valid order line must satisfy, keyed by violation name. Spark treats NaN as greater
# than any number, so the "> 0" checks must exclude it explicitly.
VALIDATION_RULES = {
    "no_customer": "customer_id IS NOT NULL",
    "bad_sales": "sales > 0 AND NOT isnan(sales)",
    "bad_price": "product_price > 0 AND NOT isnan(product_price)",
    "bad_quantity": "order_item_quantity > 0",
}


def is_valid() -> Column:
    """Return a predicate that is true if a row passes all rules, else false or null. Pushes down to Parquet."""
    return F.expr(" AND ".join(VALIDATION_RULES.values()))


def with_violation_flags(df: DataFrame) -> DataFrame:
    """Add one non-null boolean column per validation rule, true where the row violates it."""
    return df.selectExpr(
        "*",
        *(
            f"({rule}) IS NOT TRUE AS {violation}"
            for violation, rule in VALIDATION_RULES.items()
        ),
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return exactly the rows that ``is_valid`` filters out, with their violation flags."""
    return with_violation_flags(df).filter(" OR ".join(VALIDATION_RULES))


def arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the sort columns for duplicate events: ingestion time, then topic offset and partition if present."""
    return [
        column
        for column in ("ingestion_time", "topic_offset", "topic_partition")
        if column in df.columns
    ]


def select_valid_rows(
    bronze: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Return the valid rows, projected to ``columns`` plus the columns needed for deduplication."""
    return bronze.filter(is_valid()).select(
        *dict.fromkeys((*EVENT_KEY, *columns, *arrival_order_columns(bronze)))
    )


def validate_and_deduplicate(
    bronze: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Return the first valid row for each event id, treating rows with a null id as duplicates of one event.

    Validation runs first, so an invalid duplicate never displaces a valid row. Only ``columns`` are read,
    shuffled and returned.
    """
    valid_rows = select_valid_rows(bronze, columns)
    return first_per_key(
        valid_rows, EVENT_KEY, F.struct(*arrival_order_columns(valid_rows))
    ).select(*columns)


def get_new_events(
    bronze: DataFrame, history: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Return ``event_id`` and ``columns`` for the valid, deduplicated bronze events that are not in ``history``.

    Full rows are expensive to shuffle, so events that occur once and are not in the history bypass the shuffle.
    """
    columns = tuple(dict.fromkeys((*EVENT_KEY, *columns)))
    if columns != LINE_COLUMNS:
        return null_safe_anti_join(
            validate_and_deduplicate(bronze, columns), history, EVENT_KEY
        )
    valid_rows = select_valid_rows(bronze)
    unique_rows, possible_duplicates = split_by_key_uniqueness(
        valid_rows, EVENT_KEY, valid_rows, history
    )
    return unique_rows.select(*columns).unionByName(
        null_safe_anti_join(
            validate_and_deduplicate(possible_duplicates), history, EVENT_KEY
        )
    )


def to_silver_rows(lines: DataFrame) -> DataFrame:
    """Select the silver columns present in ``lines`` and add the order date partition columns."""
    present = lines.columns
    return with_date_partitions(
        lines.select(*(column for column in LINE_COLUMNS if column in present)),
        "order_date",
    )


def recency_order() -> Column:
    """Return the sort key for an order line's events: event time, then event id, with nulls first."""
    return F.struct("event_time", "event_id")


def get_latest_order_lines(events: DataFrame) -> DataFrame:
    """Return the latest event for each order line, excluding events with a null ``order_item_id``."""
    return last_per_key(
        events.filter("order_item_id IS NOT NULL"), LINE_KEY, recency_order()
    )
