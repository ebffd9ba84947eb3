"""Helpers for comparing results regardless of row order."""

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatch = next(
        ((a, e) for a, e in zip(actual, expected) if not _close(a, e)), None
    )
    assert mismatch is None, f"got {mismatch[0]!r:.900}\nexpected {mismatch[1]!r:.900}"
    assert len(actual) == len(expected)


def _normalize_row(row) -> tuple:
    return tuple(
        value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        for value in row
    )


def _sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _close(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        type(a) is type(e)
        and (
            math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)
            if type(a) is float
            else a == e
        )
        for a, e in zip(actual, expected)
    )
