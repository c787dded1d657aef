"""Helpers for comparing tables regardless of row order."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[dict]


def as_dicts(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value + 0.0:.5f}" for value in row.values() if isinstance(value, float)
    ]


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same columns in the same order, and the same rows including duplicates."""
    actual, expected = (
        sorted(as_dicts(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        mismatches = [
            name
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
