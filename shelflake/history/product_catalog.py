"""A persisted catalog of each product's latest known state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelflake.operators.lookup import semi_join_on_keys
from shelflake.plans.offers import (
    PRODUCT_KEY,
    select_valid_listings,
    deduplicate_listings,
)
from shelflake.sources.journal import UpsertTable
from shelflake.sources.scratch import materialize

_SCHEMA = (
    "category string, title string, first_seen date, last_seen date, run_timestamp string, "
    "price double, mrp double, reviews int, rating double, bought int"
)


class ProductCatalog:
    """One row per product, with its first and last seen dates and its latest listing's values.

    Each row stores the latest listing's run timestamp, which makes merges idempotent and
    independent of the order in which listings arrive.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, _SCHEMA, PRODUCT_KEY)

    def read(self) -> DataFrame:
        """Return the current entry for every product ever listed."""
        return self.table.read().drop("run_timestamp")

    def merge(self, silver: DataFrame) -> None:
        """Upsert products from new silver rows in a single atomic commit."""
        seen_dates = dict.fromkeys(("first_seen", "last_seen"), col("scrape_date"))
        entries = _deduplicate_entries(
            select_valid_listings(silver).withColumns(seen_dates)
        )
        if self.table.commits():
            entries = materialize(entries)
            existing = semi_join_on_keys(self.table.read(), entries, PRODUCT_KEY)
            entries = _deduplicate_entries(existing.unionByName(entries))
        self.table.commit(entries)


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    return deduplicate_listings(
        entries,
        PRODUCT_KEY,
        first_seen=F.min("first_seen"),
        last_seen=F.max("last_seen"),
    )
