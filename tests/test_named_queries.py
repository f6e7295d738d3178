"""Contract tests that apply to every named query."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelflake.registry import get_queries_by_name
from shelflake.sqlspec import has_sql
from tests.support.compare import (
    UNSCALABLE_OPERATOR_PATTERN,
    assert_same_rows,
    collect_rows,
)
from tests.support.tables import write_inputs

QUERIES = get_queries_by_name()

EMPTY_INPUT_ROW_COUNTS = {
    "bronze_summary_stats": 11,
    "catalog_listing": 48,
    "layer_backlog": 2,
    "null_profile_by_layer": 44,
}


def run_queries_concurrently(request, spark, data_dir):
    """Submit the query of each selected test that uses the requesting fixture.

    Queries run concurrently because a single query leaves most cores idle.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, collect_rows(result_df)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def runs_on_samples(request, spark, data_dir):
    yield from run_queries_concurrently(request, spark, data_dir)


@pytest.fixture(scope="module")
def runs_on_empty_tables(request, spark, tmp_path_factory):
    yield from run_queries_concurrently(
        request, spark, write_inputs(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_sql_spec(runs_on_samples, stated, capsys, name):
    result_df, rows = runs_on_samples[name].result()
    assert rows
    assert_same_rows(rows, stated(name))

    result_df.explain()
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, capsys.readouterr().out)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(runs_on_empty_tables, name):
    _, rows = runs_on_empty_tables[name].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_query_has_docstring_and_standard_signature():
    for query in QUERIES.values():
        assert query.__doc__
        assert list(inspect.signature(query).parameters) == ["spark", "data_dir"]
