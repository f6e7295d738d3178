"""Predict a product's category by weighted voting over the phrases in its title.

A phrase is a unigram or bigram. Bigrams are needed to distinguish a compact laptop from a laptop,
because "compact" alone occurs in dozens of categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    monotonically_increasing_id,
    size,
    zip_with,
)

from shelflake.functions.text import is_missing, tokenize_words
from shelflake.operators.lookup import Lookup, get_shuffle_partitions
from shelflake.operators.ranking import top_k
from shelflake.plans.offers import PRODUCT_KEY
from shelflake.sources.scratch import materialize

# A phrase votes for a category only if at least this share of its occurrences are there. This drops
# uninformative phrases and limits each phrase to at most twenty categories.
MIN_SHARE = 0.05
# Pseudocount added to each phrase's total to down-weight rare phrases.
PRIOR_USES = 2
# Scale votes to integers so that totals do not depend on summation order.
VOTE_SCALE = 1_000_000


class CategoryModel:
    """Category classifier fitted on distinct ``category`` and ``title`` rows.

    A phrase's vote for a category is the squared share of its occurrences in that category, so one
    discriminative phrase outweighs several ambiguous ones.
    """

    def __init__(self, train_df: DataFrame) -> None:
        counts = materialize(
            _explode_phrases(train_df).groupBy("phrase", "category").count()
        )
        totals = counts.groupBy("phrase").agg(F.sum("count").alias("total"))
        share = col("count") / (col("total") + PRIOR_USES)
        vote = (share * share * VOTE_SCALE).cast("bigint").alias("vote")
        informative_phrases = counts.join(totals, "phrase").filter(share >= MIN_SHARE)
        self.votes = Lookup(
            informative_phrases.select("phrase", "category", vote), ["phrase"]
        )
        sizes = train_df.groupBy("category").count()
        self.largest_category = (
            sizes.orderBy(desc("count"), "category").limit(1).drop("count")
        )

    def predict(self, titles: DataFrame) -> DataFrame:
        """Add ``predicted_category``, using the largest category if no title phrase is known."""
        indexed = materialize(titles.withColumn("id", monotonically_increasing_id()))
        # Repartition by id first to avoid shuffling exploded rows when the votes are broadcast.
        repartitioned = indexed.repartition(
            get_shuffle_partitions(titles.sparkSession), "id"
        )
        scores = (
            self.votes.attach(_explode_phrases(repartitioned), spread_by="id")
            .groupBy("id", "category")
            .agg(F.sum("vote").alias("votes"))
        )
        top_categories = top_k(scores, ["id"], [desc("votes"), "category"], 1)
        predicted = coalesce("category", self.largest_category.scalar())
        return indexed.join(top_categories, "id", "left").select(
            *titles.columns, predicted.alias("predicted_category")
        )


def categorise_exports(
    listings: DataFrame, exports: DataFrame, holdout_start: date
) -> DataFrame:
    """Train on the months before ``holdout_start`` and predict a category for each export title.

    Titles first listed on or after that date are also scored, as a holdout set for evaluation.
    """
    is_known = (F.min("scrape_month") < holdout_start).alias("is_known")
    products = materialize(listings.groupBy(*PRODUCT_KEY).agg(is_known))
    holdout = (
        products.groupBy("title")
        .agg(bool_or("is_known").alias("seen"))
        .filter("NOT seen")
    )
    valid_exports = exports.filter(~is_missing(col("title")) & (col("title") != ""))
    legacy = valid_exports.selectExpr("'legacy' AS origin", "title").distinct()
    titles = legacy.unionByName(holdout.selectExpr("'holdout' AS origin", "title"))
    return CategoryModel(products.filter("is_known")).predict(titles)


def _explode_phrases(titles: DataFrame) -> DataFrame:
    """Explode each title into one row per distinct ``phrase`` (unigram or bigram)."""
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda left, right: concat_ws(" ", left, right)
    )
    tokenized = titles.withColumn("words", tokenize_words(col("title")))
    return tokenized.withColumn("phrase", explode(array_union("words", bigrams))).drop(
        "words"
    )
