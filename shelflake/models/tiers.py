"""Cluster each category's prices into budget, mid-range and premium tiers.

Tiers are k-means clusters of log prices. They depend only on the offer count per distinct price, so
k-means runs on those counts. Each iteration is one distributed pass over the categories, repeated
until the tiers converge or the iteration limit is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    ceil,
    col,
    exp,
    lit,
    log,
    size,
    struct,
    transform,
)

from shelflake.operators.columns import collect_sorted_structs
from shelflake.operators.lookup import Lookup
from shelflake.operators.running import price_at_rank, with_price_ranks
from shelflake.plans.offers import PRODUCT_KEY
from shelflake.sources.scratch import materialize

# Centres are initialised at these sextiles of each category's offer prices.
INITIAL_CENTRE_SEXTILES = (1, 3, 5)
MAX_ITERATIONS = 50


def assign_tiers(offers: DataFrame) -> DataFrame:
    """Return each offer's ``tier`` (1 is the cheapest) and that tier's geometric mean price."""
    products = materialize(offers.select(*PRODUCT_KEY, "price"))
    tiers = _fit_price_tiers(products.groupBy("category", "price").count())
    tiers_at_or_below = F.filter("tiers", lambda tier: tier["lowest"] <= col("price"))
    return tiers.attach(products, spread_by="title").select(
        *products.columns,
        size(tiers_at_or_below).alias("tier"),
        exp(array_max(tiers_at_or_below)["centre"]).alias("tier_price"),
    )


def _fit_price_tiers(price_counts: DataFrame) -> Lookup:
    """Fit each category's sorted ``tiers``, each with its ``centre`` and ``lowest`` price."""
    ranked_prices = materialize(with_price_ranks(price_counts, ["category"]))
    log_price, weight = log("price"), col("count")
    distances = transform("tiers", lambda tier: F.abs(log_price - tier["centre"]))
    nearest = array_position(distances, array_min(distances)).alias("nearest")
    centre = (F.sum(log_price * weight) / F.sum(weight)).alias("centre")

    tiers = Lookup(_initialise_tiers(ranked_prices), ["category"])
    for _ in range(MAX_ITERATIONS):
        updated_tiers = (
            tiers.attach(ranked_prices, spread_by="price")
            .groupBy("category", col("tiers.lowest").alias("before"), nearest)
            .agg(F.min("price").alias("lowest"), centre)
            .groupBy("category", "before")
            .agg(collect_sorted_structs("centre", "lowest").alias("tiers"))
        )
        tiers = Lookup(updated_tiers, ["category"])
        # Tiers are price ranges, so unchanged lower bounds mean that no offer was reassigned.
        if tiers.table.filter("tiers.lowest <> before").isEmpty():
            break
    return tiers


def _initialise_tiers(ranked_prices: DataFrame) -> DataFrame:
    def build_tier(price: Column) -> Column:
        return struct(log(price).alias("centre"), lit(-1.0).alias("lowest"))

    seed_prices = (
        price_at_rank(ceil(col("total") * sextile / 6) - 1)
        for sextile in INITIAL_CENTRE_SEXTILES
    )
    tiers = transform(array_distinct(array(*seed_prices)), build_tier)
    return ranked_prices.groupBy("category").agg(tiers.alias("tiers"))
