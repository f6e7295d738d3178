"""Shared Spark session and test data fixtures.

Set ``TEST_DATA_DIR`` to the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1``
sample datasets.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter as Writer
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from shelflake.lake.layout import Lake, scratch_lake
from shelflake.session import build_session
from shelflake.sqlspec import load_sql
from tests.support.compare import UNSCALABLE_OPERATOR_PATTERN, settings
from tests.support.odd_rows import make_edge_case_tables
from tests.support.tables import INPUT_SCHEMAS, read_input, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def scalable_intermediate_plans() -> Iterator[None]:
    """Assert that no checkpointed or written plan contains an unscalable operator.

    Checkpoints and writes truncate lineage, so downstream plans would not show the operator.
    """

    def with_plan_check(
        method: Callable, get_df: Callable[[object], DataFrame]
    ) -> Callable:
        def wrapper(instance: object, *args: object, **kwargs: object) -> object:
            plan = get_df(instance)._jdf.queryExecution().executedPlan().toString()
            assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan), plan
            return method(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_check(DataFrame.checkpoint, lambda df: df),
        )
        patch.setattr(
            Writer,
            "parquet",
            with_plan_check(Writer.parquet, lambda writer: writer._df),
        )
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the ``sf0.01`` sample tables plus edge-case rows and return their directory."""
    sample_dir = samples / "sf0.01"
    latest_run_timestamp = max(
        row["run_timestamp"] for row in _run_sql(sample_dir, "silver_listings")
    )
    edge_cases = make_edge_case_tables(latest_run_timestamp)
    tables = {
        name: read_input(sample_dir, name) + edge_cases.get(name, [])
        for name in INPUT_SCHEMAS
    }
    return write_inputs(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture(scope="session")
def stated(data_dir: str) -> Callable[[str], list[dict]]:
    """Return a cached function that runs a named reference SQL query against ``data_dir``."""
    return cache(lambda query_name: _run_sql(data_dir, query_name))


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return scratch_lake(spark)


@pytest.fixture(params=["broadcast", "salted"])
def any_join_strategy(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[None]:
    """Run a test once with automatic broadcast joins enabled and once with them disabled."""
    threshold = "10MB" if request.param == "broadcast" else "-1"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield


def _run_sql(input_dir: str | Path, query_name: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        result = conn.sql(load_sql(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
