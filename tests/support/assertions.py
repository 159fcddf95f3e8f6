"""Assertions that compare tables regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    rounded = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return exact, rounded


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``actual`` contains exactly the ``expected`` rows, comparing doubles within ``tolerance``."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ):
            raise AssertionError(f"found  {actual_row}\nwanted {expected_row}")
    assert len(actual_rows) == len(expected_rows)


def assert_table(
    actual: DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same column names, types and rows."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(getattr(field.type, "value_type", field.type)))
            for field in table.schema
        ]

    actual_table = actual.toArrow()
    assert get_column_types(actual_table) == get_column_types(expected)
    assert_rows(actual_table, collect_rows(expected), tolerance)
