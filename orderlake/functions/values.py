"""Rules for casting raw text to each field type, shared by CSV cells and JSON members.

Spark's casts are more lenient than the wire format (they accept ``' 3'``, ``'1f'``, or ``'2025'`` as a
date), so the text is validated with a regex first. Text that is invalid for its type becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?\d++(?:\.0*+)?\z"
DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)\z"
DATE_PATTERN = r"^(?:(\d\d?)/(\d\d?)/(\d{4})|(\d{4})-(\d\d)-(\d\d))(?: \d\d?:\d\d.*)?\z"
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def cast_text(
    text: Column, field_type: str, is_json_number: Column | bool = False
) -> Column:
    """Cast ``text`` to ``field_type``. Exponents are allowed only for floats read from unquoted JSON numbers."""
    match field_type:
        case "string":
            return text
        case "int" | "bigint":
            return F.when(
                text.rlike(INTEGER_PATTERN),
                F.substring_index(text, ".", 1).try_cast(field_type),
            )
        case "float":
            number = text.try_cast("float")
            return F.when(
                (F.lit(is_json_number) | text.rlike(DECIMAL_PATTERN))
                & (F.abs(number) < float("inf")),
                number,
            )
        case "date":
            # Normalise both date formats to year-month-day; anything else becomes "--", which casts to null.
            return F.regexp_replace(
                text, f"(?s){DATE_PATTERN}|^.+", "$3$4-$1$5-$2$6"
            ).try_cast("date")
        case "timestamp":
            with_offset = F.regexp_replace(text, rf"{TIMESTAMP_PATTERN}\z", "$0Z")
            return F.when(
                text.rlike(rf"{TIMESTAMP_PATTERN}{UTC_OFFSET_PATTERN}?\z"),
                with_offset.try_cast("timestamp"),
            )
    raise ValueError(f"No typing rule for {field_type}")


def all_finite(*columns: str) -> Column:
    """Return true if none of the numeric columns is null, NaN or infinite. The result is never null."""
    return F.expr(
        " AND ".join(
            f"{column} IS NOT NULL AND abs(double({column})) < double('inf')"
            for column in columns
        )
    )


def nan_to_null(column: str) -> Column:
    """Replace NaN with null so that sums and averages skip it."""
    return F.expr(f"CASE WHEN NOT isnan({column}) THEN {column} END")
