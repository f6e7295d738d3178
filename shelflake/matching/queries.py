"""Named queries that match titles, products and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.matching import identity, near_duplicates, neighbours
from shelflake.plans import inputs
from shelflake.plans.offers import PRODUCT_KEY, select_valid_listings


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an identity that is stable across title and image changes."""
    return identity.cluster_titles(inputs.silver(spark, data_dir))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search categories that return the same products and could share a crawl."""
    return identity.compute_category_overlaps(_load_distinct_products(spark, data_dir))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find colour variants and lightly edited relistings of a product within a category."""
    return near_duplicates.find_near_duplicate_pairs(
        _load_distinct_products(spark, data_dir)
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar titles in each current product's category."""
    return neighbours.find_nearest_titles(inputs.current_offers(spark, data_dir))


def _load_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        select_valid_listings(inputs.silver(spark, data_dir))
        .select(*PRODUCT_KEY)
        .distinct()
    )
