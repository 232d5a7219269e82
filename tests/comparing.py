"""Helpers for comparing a DataFrame with expected rows."""

import datetime as dt
import math
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame


def collect_rows(frame: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC and decimals to floats."""
    return [tuple(map(_normalize_value, row)) for row in frame.collect()]


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order. Expected floats get a small tolerance; fractions and decimals do not."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert (
            rows_match
        ), f"got {row}\nnot {tuple(map(_normalize_value, expected_row))}\n({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {actual_rows[len(expected_rows) :][:3]}, missing: {expected_rows[len(actual_rows) :][:3]}"


def _normalize_value(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.UTC)
    return float(value) if isinstance(value, Fraction | Decimal) else value


def _sort_key(row) -> list[str]:
    return [
        f"{value + 0:.9e}" if isinstance(value, float) else repr(value)
        for value in map(_normalize_value, row)
    ]


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-12) or (
            math.isnan(value) and math.isnan(expected)
        )
    return _normalize_value(value) == _normalize_value(expected) and type(
        _normalize_value(value)
    ) is type(_normalize_value(expected))
