"""Helpers for comparing results regardless of row order."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timestamps normalized to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def assert_rows_equal(actual, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a rounding tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(v, rel=1e-9, abs=1e-9, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


def assert_matches_sql(result: DataFrame, database, query: str) -> None:
    """Assert that a Spark result has the same columns, types and rows as a DuckDB query."""
    actual = result.toArrow()
    expected = database.sql(query).to_arrow_table()

    def normalize_schema(table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).split("[")[0].removeprefix("large_"))
            for field in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected)
    assert_rows_equal(collect_rows(actual), collect_rows(expected))
