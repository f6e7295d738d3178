"""Exact matching: link titles by shared images and categories by shared titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from shelflake.operators.components import connected_components
from shelflake.operators.lookup import attach, get_shuffle_partitions
from shelflake.plans.silver import DEFAULT_IMAGE
from shelflake.sources.scratch import materialize


def cluster_titles(silver: DataFrame, default_image: str = DEFAULT_IMAGE) -> DataFrame:
    """Cluster titles transitively by shared images, labeling each cluster with its minimum title.

    Sellers edit titles and replace images, but rarely both at once. Each title is linked only to
    its image's minimum title, so a widely shared image adds just one edge per title.
    """
    image = when(~col("image_url").isin("", default_image), col("image_url")).alias(
        "photo"
    )
    title_images = materialize(silver.select("title", image).distinct())
    hubs = (
        title_images.filter("photo IS NOT NULL")
        .groupBy("photo")
        .agg(F.min("title").alias("a"), count("*").alias("titles"))
        .filter("titles > 1")
    )
    edges = attach(title_images, hubs, ["photo"], spread_by="title").selectExpr(
        "a", "title AS b"
    )

    components = connected_components(edges).toDF("title", "component")
    clusters = components.groupBy("component").agg(
        F.min("title").alias("least"), count("*").alias("size")
    )
    return (
        title_images.select("title")
        .distinct()
        .join(
            attach(components, clusters, ["component"], spread_by="title"),
            "title",
            "left",
        )
        .selectExpr(
            "title",
            "coalesce(least, title) AS cluster_title",
            "coalesce(size, 1L) AS cluster_size",
        )
    )


def compute_category_overlaps(products: DataFrame) -> DataFrame:
    """Return the category pairs that share titles, with their Jaccard similarity.

    Titles are aggregated by category set, so each distinct set is exploded once regardless of how
    many titles have it. Every generated pair appears in the result. Rows are repartitioned by
    category and set before generating pairs, which spreads one category's work across many tasks.
    """
    category_sets = materialize(
        products.groupBy("title")
        .agg(sort_array(collect_set("category")).alias("categories"))
        .groupBy("categories")
        .agg(count("*").alias("titles"))
    )
    exploded = category_sets.select(
        "*", posexplode("categories").alias("place", "category_a")
    )
    title_counts = exploded.groupBy("category_a").agg(F.sum("titles").alias("titles_a"))
    remaining_categories = F.slice("categories", col("place") + 2, size("categories"))
    overlaps = (
        exploded.select("category_a", "titles", remaining_categories.alias("later"))
        .repartition(
            get_shuffle_partitions(products.sparkSession), "category_a", "later"
        )
        .select("category_a", "titles", explode("later").alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("titles").alias("shared_titles"))
    )
    return (
        overlaps.join(title_counts, "category_a")
        .join(title_counts.toDF("category_b", "titles_b"), "category_b")
        .selectExpr(
            "category_a",
            "category_b",
            "titles_a",
            "titles_b",
            "shared_titles",
            "shared_titles / (titles_a + titles_b - shared_titles) AS jaccard",
        )
    )
