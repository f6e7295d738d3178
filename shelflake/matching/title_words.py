"""Tokenize titles into words sorted by document frequency, as input to both similarity searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    xxhash64,
)

from shelflake.functions.text import words
from shelflake.operators.columns import collect_sorted_structs
from shelflake.operators.lookup import attach
from shelflake.plans.offers import PRODUCT_KEY
from shelflake.sources.scratch import materialize


def tokenize_titles_by_rarity(products: DataFrame) -> DataFrame:
    """Tokenize the titles of already deduplicated products, dropping titles with no words.

    ``id`` is a unique row ID and ``category_size`` is the number of titles in the category.
    ``words`` contains category-specific 64-bit word hashes, rarest first, and ``holders`` contains
    each word's document frequency within the category.
    """
    titles = materialize(
        products.select(*PRODUCT_KEY, monotonically_increasing_id().alias("id"))
    )
    postings = titles.select(
        "id", "category", explode(words(col("title"))).alias("word")
    )
    postings = materialize(
        postings.select("id", xxhash64("category", "word").alias("word"))
    )
    doc_freqs = postings.groupBy("word").agg(count("*").alias("holders"))
    sorted_words = (
        attach(postings, doc_freqs, ["word"], spread_by="id")
        .groupBy("id")
        .agg(collect_sorted_structs("holders", "word").alias("ordered"))
        .selectExpr("id", "ordered.word AS words", "ordered.holders AS holders")
    )
    category_sizes = titles.groupBy("category").agg(count("*").alias("category_size"))
    return sorted_words.join(
        attach(titles, category_sizes, ["category"], spread_by="id"), "id"
    )
