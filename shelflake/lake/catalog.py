"""Register the lake's tables in the Spark catalog so dashboards can query them with SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelflake.lake.layout import Lake
from shelflake.operators.columns import explode_labelled_rows
from shelflake.sources.catalog_entry import quote_identifier, quote_literal
from shelflake.sources.dated_table import PARTITION, DatePartitionedTable
from shelflake.sources.files import Folder

LATEST_VIEW = "products_gold_latest"


def register_silver(lake: Lake) -> DataFrame:
    """Register or refresh ``products_silver`` and return the catalog table."""
    return _register(lake, lake.silver)


def register_gold(lake: Lake) -> DataFrame:
    """Register or refresh ``products_gold`` and its latest-partition view, and return the table.

    The view is created once and resolves the latest date at query time.
    """
    mart = _register(lake, lake.gold)
    view = quote_identifier(lake.database, LATEST_VIEW)
    table = lake.gold.entry.name
    if not lake.spark.catalog.tableExists(view):
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS "
            f"SELECT * FROM {table} WHERE {PARTITION} = (SELECT max({PARTITION}) FROM {table})"
        )
    return mart


def read_latest_view(lake: Lake) -> DataFrame:
    """Read the mart's latest partition through the view created by ``register_gold``."""
    return lake.spark.table(quote_identifier(lake.database, LATEST_VIEW))


def register_all(lake: Lake) -> None:
    """Register or refresh both tables and the view."""
    register_silver(lake)
    register_gold(lake)


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """List every column in the database with its type and the row count of its table or view."""
    quoted_database = quote_identifier(database)
    tables = (
        spark.sql(f"SHOW TABLES IN {quoted_database}")
        .filter("NOT isTemporary")
        .collect()
    )
    view_names = {
        view.viewName
        for view in spark.sql(f"SHOW VIEWS IN {quoted_database}").collect()
    }
    if not tables:
        raise ValueError(f"database {database} holds no table or view")
    descriptions = [
        _describe_object(
            spark, database, table.tableName, table.tableName in view_names
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, descriptions)


def _describe_object(
    spark: SparkSession, database: str, name: str, is_view: bool
) -> DataFrame:
    qualified_name = quote_identifier(database, name)
    # DESCRIBE lists all columns, then rows that start with "#", then the partition columns again.
    describe_rows = spark.sql(f"DESCRIBE TABLE {qualified_name}").collect()
    column_names = [row.col_name for row in describe_rows]
    columns = {
        row.col_name.lower(): {
            "object_kind": lit("view" if is_view else "table"),
            "data_type": lit(row.data_type),
            "is_partition": lit(column_names.count(row.col_name) > 1),
        }
        for row in describe_rows
        if not row.col_name.startswith("#")
    }
    row_count = spark.table(qualified_name).agg(count("*").alias("row_count"))
    return row_count.select(
        lit(name.lower()).alias("object_name"),
        explode_labelled_rows("column_name", columns),
        "row_count",
    )


def _register(lake: Lake, table: DatePartitionedTable) -> DataFrame:
    location = quote_literal(Folder(lake.spark, lake.state) / "database")
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(lake.database)} LOCATION {location}"
    )
    return table.register()
