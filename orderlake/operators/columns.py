"""Column transformation helpers shared by the operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.values import cast_text
from orderlake.schema import Field, group_fields_by_type


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Catalyst inlines a projected expression into every filter that references it, but does not inline
    the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def cast_text_array(raw_values: Column, field_type: str) -> Column:
    """Cast each element of a raw string array to ``field_type``."""
    return (
        raw_values
        if field_type == "string"
        else F.transform(raw_values, lambda text: cast_text(text, field_type))
    )


def cast_fields(
    df: DataFrame,
    keep: Sequence[str],
    fields: Sequence[Field],
    parse_values: Callable[[str], Column],
) -> DataFrame:
    """Select the ``keep`` columns and a typed column per field; ``parse_values`` returns a type's values as an array.

    Fields of the same type are cast together as an array. One expression per field would generate
    a method too large for the JVM to compile, and Spark would fall back to interpreted execution.
    """
    groups = group_fields_by_type(fields)
    typed_arrays = F.struct(
        *(parse_values(field_type).alias(f"{field_type}s") for field_type in groups)
    )
    columns = (
        f"typed.{field.type}s[{groups[field.type].index(field)}] AS {field.column}"
        for field in fields
    )
    return with_column_evaluated_once(df, "typed", typed_arrays).selectExpr(
        *keep, *columns
    )


def unpivot_categories(df: DataFrame, category_columns: Sequence[str]) -> DataFrame:
    """Unpivot ``category_columns`` into ``column_name`` and ``category_value``, one row per input row and column."""
    id_columns = [column for column in df.columns if column not in category_columns]
    return df.unpivot(
        id_columns, list(category_columns), "column_name", "category_value"
    )
