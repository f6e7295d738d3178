"""Stratified sampling for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, xxhash64

from shelflake.operators.ranking import top_k
from shelflake.plans.offers import OFFER_KEY
from shelflake.sources.scratch import materialize

SAMPLE_SIZE = 20


def sample_per_category(
    offers: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample ``size`` offers per category; ``weight`` is the number of offers each row represents.

    Offers with the lowest key hashes are selected, so the sample is deterministic for a given
    seed, regardless of input order or partitioning.
    """
    population = materialize(offers.select(*OFFER_KEY, "price", "mrp"))
    key_hash = xxhash64(lit(seed), *OFFER_KEY)
    sampled = top_k(population, ["category"], [key_hash, "title", "scrape_month"], size)
    weight = col("count") / least("count", lit(size))
    category_counts = population.groupBy("category").count()
    return sampled.join(category_counts, "category").select(
        *population.columns, weight.alias("weight")
    )
