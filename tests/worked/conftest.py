"""Fixture and helpers for running a named query on small test inputs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelflake.registry import get_queries_by_name
from tests.support.tables import Rows, write_inputs


class QueryResult:
    """Collected query rows, with dates as strings and floats rounded to four decimal places."""

    def __init__(self, df: DataFrame) -> None:
        self.rows = [
            {k: _normalize_value(v) for k, v in row.asDict().items()}
            for row in df.collect()
        ]

    def expect(
        self, columns: str, expected: Iterable[tuple], **filters: object
    ) -> None:
        """Assert that rows matching ``filters`` equal ``expected`` on ``columns``, in any order."""
        matching_rows = (row for row in self.rows if filters.items() <= row.items())
        actual = [tuple(row[name] for name in columns.split()) for row in matching_rows]
        assert Counter(actual) == Counter(expected)


@pytest.fixture
def ask(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., QueryResult]:
    def run_query(name: str, listings: Rows = (), **tables: Rows) -> QueryResult:
        data_dir = write_inputs(
            tmp_path_factory.mktemp(name), raw_listings=listings, **tables
        )
        return QueryResult(get_queries_by_name()[name](spark, data_dir))

    return run_query


def _normalize_value(value: object) -> object:
    if isinstance(value, date):
        return str(value)
    return round(value, 4) if isinstance(value, float) else value
