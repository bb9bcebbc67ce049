"""Parse CSV export records into typed order lines.

Input is one row per record: ``file_name``, ``record_no`` (0 for the header) and ``record_bytes``.
Each file is parsed using its own header, and its records can be spread across tasks.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.csv_cells import split_cells
from orderlake.operators.columns import (
    cast_text_array,
    cast_fields,
    with_column_evaluated_once,
)
from orderlake.operators.keyed import join_lookup
from orderlake.schema import ORDER_FIELDS, Field, group_fields_by_type
from orderlake.session import materialize

_IS_DATA = "record_no <> 0 AND length(record_bytes) > 0"
_IS_HEADER = "record_no = 0 AND length(record_bytes) > 0"


def _string_array(values: Iterable[str]) -> Column:
    return F.expr("array({})".format(", ".join(f"'{value}'" for value in values)))


def _header_array(fields: Iterable[Field]) -> Column:
    return _string_array(field.header for field in fields)


def inspect_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its ``headers``, any missing or extra headers, and its data record count.

    A file is ``accepted`` when no header is missing. The result is materialized because it is used
    both for reporting and for mapping cells to fields.
    """
    # Grouping by the header makes the full scan a hash aggregate with two groups per file.
    files = (
        records.groupBy(
            "file_name",
            F.expr(f"CASE WHEN {_IS_HEADER} THEN record_bytes END AS header"),
        )
        .agg(F.expr(f"count_if({_IS_DATA}) AS data_records"))
        .groupBy("file_name")
        .agg(
            F.max("header").alias("header"), F.sum("data_records").alias("data_records")
        )
        .withColumn("headers", F.coalesce(split_cells("header"), F.array()))
    )
    missing = F.array_except(_header_array(ORDER_FIELDS), "headers")
    extra = F.array_except("headers", _header_array(ORDER_FIELDS))
    return materialize(
        files.select(
            "file_name",
            "headers",
            F.array_join(F.sort_array(missing), "|").alias("missing_headers"),
            F.array_join(F.sort_array(extra), "|").alias("extra_headers"),
            "data_records",
            (F.size(missing) == 0).alias("accepted"),
        )
    )


def _with_cells(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the data records of accepted files with their ``cells`` and the cell indexes for each field type."""

    def header_index(header: Column) -> Column:
        return (F.array_position("headers", header) - 1).cast("int")

    index_columns = (
        F.transform(_header_array(fields), header_index).alias(f"{field_type}_places")
        for field_type, fields in group_fields_by_type(ORDER_FIELDS).items()
    )
    layouts = files.filter("accepted").select(
        "file_name", F.size("headers").alias("width"), *index_columns
    )
    records_with_layout = join_lookup(records.filter(_IS_DATA), layouts, ["file_name"])
    return with_column_evaluated_once(
        records_with_layout, "cells", split_cells("record_bytes")
    )


def _cells_of_type(field_type: str) -> Column:
    """Return the cells for all fields of one type as an array, with null for empty or missing cells."""
    return F.expr(
        f"transform({field_type}_places, place -> if(get(cells, place) = '', NULL, get(cells, place)))"
    )


def _parse_cells_of_type(field_type: str) -> Column:
    return cast_text_array(_cells_of_type(field_type), field_type)


def order_lines(records: DataFrame, files: DataFrame) -> DataFrame:
    """Parse the data records of accepted files into ``file_name``, ``record_no`` and the 53 typed fields.

    ``files`` is the result of ``inspect_files``. Rows are neither validated nor deduplicated.
    """
    return cast_fields(
        _with_cells(records, files),
        ("file_name", "record_no"),
        ORDER_FIELDS,
        _parse_cells_of_type,
    )


def find_malformed_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the records that do not parse cleanly, with their raw bytes and a list of ``faults``.

    Each entry names an unparseable field, or is ``_short`` or ``_long`` for too few or too many cells.
    """
    width_errors = F.expr(
        """CASE WHEN size(cells) = width THEN array() ELSE
        array(struct(if(size(cells) < width, '_short', '_long') AS field_name, string(NULL) AS cell_text)) END"""
    )
    parse_errors = (
        _unparseable_cells(fields, field_type)
        for field_type, fields in group_fields_by_type(ORDER_FIELDS).items()
        if field_type != "string"
    )
    checked = with_column_evaluated_once(
        _with_cells(records, files), "faults", F.concat(width_errors, *parse_errors)
    )
    return checked.filter("size(faults) > 0").select(
        "file_name", "record_no", "record_bytes", "faults"
    )


def _unparseable_cells(fields: Sequence[Field], field_type: str) -> Column:
    cells = F.arrays_zip(
        _string_array(field.column for field in fields).alias("field_name"),
        _cells_of_type(field_type).alias("cell_text"),
        _parse_cells_of_type(field_type).alias("value"),
    )
    unparseable = F.filter(
        cells, lambda cell: cell["cell_text"].isNotNull() & cell["value"].isNull()
    )
    return F.transform(unparseable, lambda cell: cell.dropFields("value"))
