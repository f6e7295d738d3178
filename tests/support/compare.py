"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import regex
from pyspark.sql import DataFrame, SparkSession

# Cartesian and nested loop joins, row-at-a-time Python UDFs, and data cached only on executors.
UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|InMemoryRelation"
)


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    """Collect a DataFrame or an iterable of rows into a list of dicts."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column."""
    return sorted(row[column] for row in collect_rows(df.select(column)))


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group rows by the given key columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def extract_words(text: str) -> set[str]:
    """Return the distinct lowercased words (sequences of Unicode letters, marks and digits)."""
    return set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text.lower()))


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: (name in float_columns, name))

    def sort_key(row: dict) -> list:
        return [
            (False, 0) if row[name] is None else (True, _round_if_float(row[name]))
            for name in columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in columns
        ), (actual_row, expected_row)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _round_if_float(value: object) -> object:
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-7)
    return actual == expected
