"""Product demand metrics: review growth and price elasticity.

Silver fills missing counts with 0, so both jobs skip zero counts and compare against the last
month with an observed count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log, sqrt, try_divide, when

from shelflake.functions.dates import month_index
from shelflake.history.price_moves import with_previous_offer
from shelflake.plans.offers import OFFER_KEY

# A burst is a monthly review gain that reaches both this threshold and the previous review count.
BURST_REVIEWS = 20

# Price changes beyond this factor are treated as scraping errors.
MAX_PRICE_FACTOR = 2


def review_growth(offers: DataFrame, burst_reviews: int = BURST_REVIEWS) -> DataFrame:
    """Compute each product's review growth since its previous nonzero review count.

    ``trend`` is ``fell`` if the shop removed reviews, ``burst`` if the count spiked (as happens
    with purchased reviews or merged listings), and ``steady`` otherwise.
    """
    delta = col("reviews") - col("previous_reviews")
    months_elapsed = month_index(col("scrape_month")) - month_index(
        col("previous_month")
    )
    is_burst = delta / months_elapsed >= greatest(
        "previous_reviews", lit(burst_reviews)
    )
    observations = with_previous_offer(offers.filter("reviews > 0"), "reviews")
    return observations.filter("previous_month IS NOT NULL").select(
        *OFFER_KEY,
        "previous_month",
        "reviews",
        delta.alias("new_reviews"),
        (delta / months_elapsed).alias("reviews_per_month"),
        when(delta < 0, "fell")
        .when(is_burst, "burst")
        .otherwise("steady")
        .alias("trend"),
    )


def price_elasticity(
    offers: DataFrame, largest_factor: float = MAX_PRICE_FACTOR
) -> DataFrame:
    """Estimate the percent change in purchases for a 1% price increase, per category.

    Uses within-product changes, so sales differences between cheap and expensive products do not
    bias the result. Fits log changes on log changes by least squares through the origin.
    """
    price_ratio = col("price") / col("previous_price")
    log_changes = (
        with_previous_offer(offers.filter("bought > 0"), "bought")
        .filter(
            (price_ratio != 1) & price_ratio.between(1 / largest_factor, largest_factor)
        )
        .select(
            "category",
            log(price_ratio).alias("x"),
            log(col("bought") / col("previous_bought")).alias("y"),
        )
    )
    sum_xx, sum_xy, sum_yy = (F.sum(col(a) * col(b)) for a, b in ("xx", "xy", "yy"))
    residual_sum_sq = greatest(sum_yy - sum_xy * sum_xy / sum_xx, lit(0.0))
    return log_changes.groupBy("category").agg(
        count("*").alias("price_changes"),
        (sum_xy / sum_xx).alias("elasticity"),
        sqrt(try_divide(residual_sum_sq, (count("*") - 1) * sum_xx)).alias(
            "standard_error"
        ),
    )
