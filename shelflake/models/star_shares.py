"""Estimate the star distribution of reviewed products whose rating popover failed to load."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log

from shelflake.schemas import GOLD_STAR_COLUMNS, STARS
from shelflake.sources.scratch import materialize

ESTIMATE_COLUMNS = tuple(
    name.replace("percentage", "estimate") for name in GOLD_STAR_COLUMNS
)

# Weight of the coarser estimate, in observed histograms, when used as the prior for a finer group.
PRIOR_HISTOGRAMS = 10


def estimate_star_shares(mart: DataFrame) -> DataFrame:
    """Estimate the five star percentages per rating and review count on the mart's latest date.

    The prior is a binomial distribution whose mean is the rating. It is blended with the average of
    earlier complete histograms with that rating, then with those that also have a similar review
    count. Each step is a weighted average of distributions, so the percentages sum to 100.
    """
    groups = materialize(_aggregate_histograms(mart))
    latest_date = groups.agg(F.max("scrape_date")).scalar()
    reviewed = groups.filter(
        "total_reviews > 0 AND avg_rating BETWEEN 1 AND 5"
    ).withColumn("review_band", floor(log(4.0, "total_reviews")))
    history = reviewed.filter(col("scrape_date") < latest_date)

    p = (col("avg_rating") - 1) / 4
    binomial_prior = {
        name: 100 * math.comb(4, star - 1) * F.pow(p, star - 1) * F.pow(1 - p, 5 - star)
        for name, star in zip(ESTIMATE_COLUMNS, STARS)
    }
    estimates = (
        reviewed.filter(col("scrape_date") == latest_date)
        .drop("histograms", *GOLD_STAR_COLUMNS)
        .withColumns(binomial_prior)
    )
    for keys in (["avg_rating"], ["avg_rating", "review_band"]):
        estimates = _refine_estimates(estimates, history, keys)
    return estimates.select(
        "avg_rating", "total_reviews", "incomplete_rows", *ESTIMATE_COLUMNS
    )


def _aggregate_histograms(mart: DataFrame) -> DataFrame:
    """Normalise valid histograms to 100 and sum them by date, rating and review count."""
    is_valid = f"star_sum > 0 AND least({', '.join(GOLD_STAR_COLUMNS)}) >= 0"
    return (
        mart.withColumn("star_sum", expr(" + ".join(["0D", *GOLD_STAR_COLUMNS])))
        .groupBy("scrape_date", "avg_rating", "total_reviews")
        .agg(
            expr("count_if(star_sum IS NULL) AS incomplete_rows"),
            expr(f"count_if({is_valid}) AS histograms"),
            *(
                expr(f"sum(if({is_valid}, 100D * {name} / star_sum, 0D)) AS {name}")
                for name in GOLD_STAR_COLUMNS
            ),
        )
    )


def _refine_estimates(
    estimates: DataFrame, observed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    sum_columns = ["histograms", *GOLD_STAR_COLUMNS]
    sums = observed.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    smoothed = {
        estimate: expr(
            f"least(100D, coalesce(({name} + {PRIOR_HISTOGRAMS} * {estimate}) "
            f"/ (histograms + {PRIOR_HISTOGRAMS}), {estimate}))"
        )
        for estimate, name in zip(ESTIMATE_COLUMNS, GOLD_STAR_COLUMNS)
    }
    return (
        estimates.join(sums, list(keys), "left")
        .withColumns(smoothed)
        .drop(*sum_columns)
    )
