"""Populate empty layers from the full crawl history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelflake.lake import catalog
from shelflake.lake.layout import Lake
from shelflake.plans.bronze import to_bronze
from shelflake.plans.gold import to_gold
from shelflake.plans.silver import to_silver
from shelflake.sources.dated_table import DatePartitionedTable, cluster_by_date


def append_history(lake: Lake, raw: DataFrame) -> None:
    """Append raw records to bronze by scrape date. This is the only shuffle from raw to gold."""
    lake.bronze.append(cluster_by_date(to_bronze(raw)))


def build_silver(lake: Lake) -> None:
    """Clean all bronze rows and load them into an empty silver table."""
    _load_empty_table(lake.silver, to_silver(lake.bronze.read()))


def load_silver(lake: Lake, raw: DataFrame) -> None:
    """Clean raw records and load them into an empty silver table without persisting bronze."""
    _load_empty_table(lake.silver, to_silver(cluster_by_date(to_bronze(raw))))


def build_gold(lake: Lake) -> DataFrame:
    """Populate an empty gold mart from all of ``products_silver``, then register and return it."""
    _load_empty_table(lake.gold, to_gold(catalog.register_silver(lake)))
    return catalog.register_gold(lake)


def _load_empty_table(table: DatePartitionedTable, df: DataFrame) -> None:
    if table.dates():
        raise ValueError(
            f"{table.path} holds data already; extend or rebuild it instead"
        )
    table.append(df)
