"""Compact summaries of the full history, for the dashboard's counters, sliders and filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from shelflake.dashboard.market_figures import aggregate_all_grains
from shelflake.dashboard.mart_figures import filter_categorised
from shelflake.functions.dates import month_start
from shelflake.functions.text import words
from shelflake.operators.lookup import attach
from shelflake.sources.journal import Journal
from shelflake.sources.scratch import materialize

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

SLIDER_PERCENTILES = (5, 25, 50, 75, 95)
# The quantile sketch's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000

FREQUENT_SHARE = 0.05


class TitleSketches:
    """Persisted HyperLogLog sketches of the titles per category and month.

    Each new crawl appends its own sketches, and counts at any grain need only the stored sketches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "category string, scrape_month date, listings bigint, titles binary"
        self.journal = Journal(spark, path, schema)

    def add(self, silver: DataFrame) -> None:
        """Append counts and sketches for silver rows, which must not have been added before."""
        grouped = silver.filter("category IS NOT NULL").groupBy(
            "category", month_start(col("scrape_date")).alias("scrape_month")
        )
        # Hash titles first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(xxhash64("title"), SKETCH_BITS)
        self.journal.commit(
            grouped.agg(count("*").alias("listings"), sketch.alias("titles"))
        )

    def distinct_titles(self) -> DataFrame:
        """Return exact listing counts and approximate distinct title counts at every grain."""
        return aggregate_all_grains(
            self.journal.read(),
            F.sum("listings").alias("listings"),
            hll_sketch_estimate(hll_union_agg("titles")).alias("distinct_titles"),
        )


def price_percentiles(
    mart: DataFrame, percentiles: Sequence[int] = SLIDER_PERCENTILES
) -> DataFrame:
    """Compute approximate price percentiles per category using mergeable quantile sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    categories = (
        filter_categorised(mart)
        .groupBy("product_category")
        .agg(
            count("*").alias("listings"),
            percentile_approx("current_price", fractions, QUANTILE_ACCURACY).alias(
                "price"
            ),
        )
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percentile"), "price")
    return categories.select("product_category", "listings", inline(pairs)).select(
        "product_category", "percentile", "listings", "price"
    )


def frequent_words(silver: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Return words found in at least ``min_share`` of a category's listings, with exact shares.

    Titles repeat across crawls, so they are aggregated first and each is tokenized only once.
    """
    title_counts = (
        silver.filter("category IS NOT NULL").groupBy("category", "title").count()
    )
    # Append an empty-string sentinel to every title; its count is the category's listing total.
    tokens = array_append(words(col("title")), "")
    word_counts = materialize(
        title_counts.select("category", "count", explode(tokens).alias("word"))
        .groupBy("category", "word")
        .agg(F.sum("count").alias("count"))
    )
    totals = word_counts.filter("word = ''").selectExpr("category", "count AS listings")
    shares = attach(
        word_counts.filter("word <> ''"), totals, ["category"], spread_by="word"
    ).selectExpr("category", "word", "listings", "count / listings AS title_share")
    return shares.filter(col("title_share") >= min_share)
