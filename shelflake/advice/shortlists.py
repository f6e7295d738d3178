"""Rank and shortlist products within each category. All functions expect one month of offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from shelflake.operators.lookup import attach
from shelflake.operators.ranking import top_k
from shelflake.operators.running import (
    PRECEDING_ROWS_FRAME,
    price_bucket,
    with_running_aggregate,
)
from shelflake.plans.offers import PRODUCT_KEY, filter_rated_offers
from shelflake.sources.scratch import materialize

TOP_RATED = 10
# Weight of the prior (the category's mean rating), expressed as a number of reviews.
PRIOR_REVIEWS = 50

# Ratings have one decimal place, so 1.0 to 5.0 map to integer levels 10 to 50.
LOWEST_LEVEL = 10

_OUTPUT_COLUMNS = [*PRODUCT_KEY, "price", "rating", "reviews"]


def weighted_rating(
    category_mean: Column, prior_reviews: int = PRIOR_REVIEWS
) -> Column:
    """Compute the Bayesian average rating; fewer reviews give the category mean more weight."""
    reviews = col("reviews").cast("double")
    return (reviews * col("rating") + prior_reviews * category_mean) / (
        reviews + prior_reviews
    )


def rating_leaders(
    offers: DataFrame, count: int = TOP_RATED, prior_reviews: int = PRIOR_REVIEWS
) -> DataFrame:
    """Return the top ``count`` products in each category by Bayesian average rating."""
    products = materialize(filter_rated_offers(offers).select(*_OUTPUT_COLUMNS))
    category_means = products.groupBy("category").agg(avg("rating").alias("mean"))
    score = weighted_rating(col("mean"), prior_reviews)
    # Round so that floating-point error does not break ties between equal scores.
    order = [F.round("score", 9).desc(), desc("reviews"), "title"]
    scored = attach(
        products, category_means, ["category"], spread_by="title"
    ).withColumn("score", score)
    ranked = top_k(scored, ["category"], order, count)
    return ranked.select(
        "category", "place", "title", "price", "rating", "reviews", "score"
    )


def unbeaten_offers(offers: DataFrame) -> DataFrame:
    """Return each category's Pareto frontier over price, rating and review count.

    There are only 41 possible ratings, so each offer is exploded to its own and all lower rating
    levels. At each level, a running maximum of reviews in price order identifies dominated offers.
    """
    products = materialize(filter_rated_offers(offers).select(*_OUTPUT_COLUMNS))
    level = col("level")
    offer_level = F.round(col("rating") * 10).cast("int")
    candidates = materialize(
        _prune_dominated_within_rating(products)
        .withColumn("level", explode(sequence(lit(LOWEST_LEVEL), offer_level)))
        .groupBy("category", "level", "price")
        .agg(F.max(struct("reviews", "rating")).alias("strongest"))
        .select("category", "level", "price", "strongest.*")
    )
    bucket = price_bucket(col("price"))
    reviews = col("reviews")
    with_running_max = with_running_aggregate(
        candidates, ["category", "level"], bucket, ["price"], reviews, F.max
    )
    frontier = with_running_max.filter(
        (level == offer_level) & (reviews > coalesce("preceding", lit(0)))
    )
    join_keys = ["category", "price", "rating", "reviews"]
    return attach(
        products, frontier.select(join_keys), join_keys, spread_by="title"
    ).select(*_OUTPUT_COLUMNS)


def _prune_dominated_within_rating(products: DataFrame) -> DataFrame:
    """Drop points dominated within their category, rating and price bucket (a cheap prefilter)."""
    points = products.groupBy("category", "rating", "price").agg(
        F.max("reviews").alias("reviews")
    )
    bucket_window = Window.partitionBy(
        "category", "rating", price_bucket(col("price"))
    ).orderBy("price")
    preceding_max_reviews = coalesce(
        F.max("reviews").over(bucket_window.rowsBetween(*PRECEDING_ROWS_FRAME)), lit(0)
    )
    return points.withColumn("kept", col("reviews") > preceding_max_reviews).filter(
        "kept"
    )


def cheaper_alternatives(offers: DataFrame) -> DataFrame:
    """Find each offer's top-rated alternative in ``[price / 2, price)``, if rated no lower.

    Prices are bucketed at powers of two. Each range then spans a suffix of one bucket and a prefix
    of the next, so two running minima cover it. The windows run over one row per distinct price,
    and a bucket has at most 2^23 distinct prices.
    """
    products = materialize(
        filter_rated_offers(offers).select(*PRODUCT_KEY, "price", "rating")
    )
    sort_key = struct(
        (-col("rating")).alias("rating_order"), "price", "title", "rating"
    )
    # Emit each price twice: as is, and doubled (the highest price it can be an alternative for).
    price_points = (
        products.groupBy("category", "price")
        .agg(F.min(sort_key).alias("choice"))
        .withColumn("factor", explode(lit([1, 2])))
        .withColumn("price", col("price") * col("factor"))
    )
    # The epsilon is far below the spacing of float32 prices and far above log2's rounding error.
    price_points = price_points.withColumn("piece", floor(log2("price") + 1e-9))
    bucket_window = Window.partitionBy("category", "piece")
    is_original = col("factor") == 1
    lower_price_window = bucket_window.orderBy("price").rowsBetween(
        *PRECEDING_ROWS_FRAME
    )
    best_in_bucket = F.min(when(is_original, col("choice"))).over(lower_price_window)
    best_in_previous_bucket = F.min(when(~is_original, col("choice"))).over(
        bucket_window.orderBy(desc("price"))
    )
    alternatives = price_points.withColumn(
        "best", least(best_in_bucket, best_in_previous_bucket)
    ).filter(is_original)
    join_keys = ["category", "price"]
    return (
        attach(
            products,
            alternatives.select(*join_keys, "best"),
            join_keys,
            spread_by="title",
        )
        .withColumn("best", when(col("best.rating") >= col("rating"), col("best")))
        .selectExpr(
            *products.columns,
            "best.title AS alternative_title",
            "best.price AS alternative_price",
            "best.rating AS alternative_rating",
            "price - best.price AS saving",
        )
    )
