"""Product price history as a slowly changing dimension (SCD Type 2) with validity ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from shelflake.operators.lookup import semi_join_on_keys
from shelflake.plans.offers import (
    OFFER_KEY,
    PRODUCT_KEY,
    select_listing_prices,
    product_history_window,
    deduplicate_listings,
)
from shelflake.sources.journal import UpsertTable
from shelflake.sources.scratch import materialize

_OFFER_SCHEMA = (
    "category string, title string, scrape_month date, run_timestamp string, price double, "
    "mrp double"
)
_VERSION_SCHEMA = (
    "category string, title string, version_no int, price double, mrp double, "
    "valid_from date, valid_to date, is_current boolean, offers int"
)


def build_price_versions(offers: DataFrame) -> DataFrame:
    """Collapse a product's consecutive offers with equal price and list price into one version."""
    window = product_history_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prices = struct("price", "mrp")
    version_starts = offers.withColumns(
        {
            "offer_no": row_number().over(window),
            "all_offers": count("*").over(unbounded_window).cast("int"),
            "unchanged": prices.eqNullSafe(lag(prices).over(window)),
        }
    ).filter("NOT unchanged")
    valid_to = lead("scrape_month").over(window)
    next_version_start = coalesce(lead("offer_no").over(window), col("all_offers") + 1)
    return version_starts.select(
        *PRODUCT_KEY,
        row_number().over(window).alias("version_no"),
        "price",
        "mrp",
        col("scrape_month").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        (next_version_start - col("offer_no")).alias("offers"),
    )


class PriceHistory:
    """Persisted price versions and the monthly offers they are derived from.

    A late-arriving listing can split a version or merge two, which cannot be resolved from the
    versions alone. A merge therefore upserts the offers of the affected products and recomputes
    their versions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.offers = UpsertTable(spark, f"{path}/offers", _OFFER_SCHEMA, OFFER_KEY)
        self.versions = UpsertTable(
            spark, f"{path}/versions", _VERSION_SCHEMA, PRODUCT_KEY
        )

    def read(self) -> DataFrame:
        """Return all price versions for every product."""
        return self.versions.read()

    def merge(self, silver: DataFrame) -> None:
        """Merge new silver rows into the history. If interrupted, retry with the same rows."""
        incoming = deduplicate_listings(select_listing_prices(silver), OFFER_KEY)
        if self.offers.commits():
            incoming = materialize(incoming.withColumn("arrived", lit(True)))
            existing = semi_join_on_keys(self.offers.read(), incoming, PRODUCT_KEY)
            merged = existing.unionByName(incoming, allowMissingColumns=True)
            offers = materialize(
                deduplicate_listings(merged, OFFER_KEY, arrived=F.max("arrived"))
            )
            self.offers.commit(offers.filter("arrived").drop("arrived"))
        else:
            self.offers.commit(incoming)
            offers = self.offers.read()
        self.versions.commit(build_price_versions(offers))
