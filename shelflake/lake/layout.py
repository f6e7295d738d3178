"""Storage layout for the lakehouse tables and job state."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

from shelflake.schemas import GOLD_SCHEMA, LANDED_BRONZE_SCHEMA, SILVER_SCHEMA
from shelflake.sources.catalog_entry import quote_identifier
from shelflake.sources.dated_table import DEFAULT_FORMAT, DatePartitionedTable
from shelflake.sources.scratch import create_scratch_folder

DEFAULT_DATABASE = "shelflake"
SILVER_TABLE = "products_silver"
GOLD_TABLE = "products_gold"
LAYERS = ("bronze", "silver", "gold")


class Lake:
    """The bronze, silver and gold tables, a job state directory and the catalog database.

    Each location defaults to a directory under ``root`` and can be overridden individually.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        bronze: str | None = None,
        silver: str | None = None,
        gold: str | None = None,
        state: str | None = None,
        storage_format: str = DEFAULT_FORMAT,
        database: str = DEFAULT_DATABASE,
    ) -> None:
        def make_table(
            path: str, schema: dict[str, str], name: str | None = None
        ) -> DatePartitionedTable:
            qualified_name = name and quote_identifier(database, name)
            return DatePartitionedTable(
                spark, path, schema, storage_format, qualified_name
            )

        self.spark = spark
        self.bronze = make_table(bronze or f"{root}/bronze", LANDED_BRONZE_SCHEMA)
        self.silver = make_table(
            silver or f"{root}/silver", SILVER_SCHEMA, SILVER_TABLE
        )
        self.gold = make_table(gold or f"{root}/gold", GOLD_SCHEMA, GOLD_TABLE)
        self.state = state or f"{root}/state"
        self.database = database


def scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake with its own database. Its files are deleted on application exit."""
    root = create_scratch_folder(spark, "scratch_lake")
    return Lake(spark, root, database=posixpath.basename(root))
