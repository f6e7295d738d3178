"""Per-category metrics computed directly from the dashboard mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from shelflake.operators.columns import (
    explode_labelled_rows,
    with_columns_evaluated_once,
)
from shelflake.operators.ranking import top_k
from shelflake.operators.running import price_quantile, with_price_ranks
from shelflake.schemas import GOLD_STAR_COLUMNS, STARS

CATEGORY_DATE = ["product_category", "scrape_date"]

TOP_DISCOUNTS = 10
# Lower bound of each price band, in rupees.
PRICE_BANDS = (0, 500, 1000, 2000, 5000, 10000, 20000, 50000, 100000)


def filter_categorised(mart: DataFrame) -> DataFrame:
    """Return the mart rows with a non-null category."""
    return mart.filter("product_category IS NOT NULL")


def headline_figures(mart: DataFrame) -> DataFrame:
    """Compute listing, price, discount, rating and purchase KPIs per category and scrape date.

    The mart is scanned once and pre-aggregated by distinct price, which yields the exact median as
    well as every other metric. Products without reviews are excluded from the average rating.
    """
    rating = when(col("total_reviews") > 0, col("avg_rating"))
    totals_by_price = (
        filter_categorised(mart)
        .groupBy(*CATEGORY_DATE, col("current_price").cast("double").alias("price"))
        .agg(
            F.count("*").alias("count"),
            count_if(col("discount_amount") > 0).alias("discounted"),
            F.sum(rating).alias("rating_sum"),
            F.count(rating).alias("ratings"),
            F.sum("last_month_sales").alias("units"),
        )
    )
    listing_count = F.sum("count")
    return (
        with_price_ranks(totals_by_price, CATEGORY_DATE)
        .groupBy(*CATEGORY_DATE)
        .agg(
            listing_count.alias("listings"),
            F.min("price").alias("min_price"),
            price_quantile(0.5).alias("median_price"),
            (F.sum(col("price") * col("count")) / listing_count).alias("avg_price"),
            F.max("price").alias("max_price"),
            (F.sum("discounted") / listing_count).alias("discounted_share"),
            try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
            coalesce(F.sum("units"), lit(0)).alias("units_bought"),
        )
    )


def deepest_discounts(snapshot: DataFrame, count: int = TOP_DISCOUNTS) -> DataFrame:
    """Return each category's top offers by discount percentage, deduplicated before ranking."""
    offer_columns = [
        "product_name",
        "mrp",
        "current_price",
        "discount_amount",
        "discount_percentage",
    ]
    discounted = filter_categorised(snapshot).filter(
        "current_price > 0 AND mrp > current_price"
    )
    order_by = [
        desc("discount_percentage"),
        "current_price",
        "product_name",
        desc("mrp"),
    ]
    offers = discounted.select("product_category", *offer_columns).distinct()
    ranked = top_k(offers, ["product_category"], order_by, count)
    return ranked.select("product_category", "place", *offer_columns)


def price_histogram(
    snapshot: DataFrame, bands: Sequence[int] = PRICE_BANDS
) -> DataFrame:
    """Count listings per category and price band, including empty bands."""
    counts_below = [count_if(col("current_price") < bound) for bound in bands[1:]]
    cumulative_agg = array(lit(0), *counts_below, F.count("*")).alias("cumulative")
    cumulative_counts = col("cumulative")
    metrics_by_band = {
        lower_bound: {
            "listings": cumulative_counts[band] - cumulative_counts[band - 1],
            "cumulative_share": cumulative_counts[band] / cumulative_counts[len(bands)],
        }
        for band, lower_bound in enumerate(bands, start=1)
    }
    categories = (
        filter_categorised(snapshot).groupBy("product_category").agg(cumulative_agg)
    )
    return categories.select(
        "product_category", explode_labelled_rows("band_from", metrics_by_band)
    )


def star_mix(mart: DataFrame) -> DataFrame:
    """Compute the star rating distribution per category and date, weighted by review count."""
    listings = with_columns_evaluated_once(
        filter_categorised(mart),
        reviews=col("total_reviews"),
        shares=struct(*GOLD_STAR_COLUMNS),
    )
    shares = {name: col("shares")[name].cast("double") for name in GOLD_STAR_COLUMNS}
    reviewed = listings.filter((col("reviews") > 0) & (sum(shares.values()) > 0))
    estimates = [
        F.sum(col("reviews") * shares[name] / 100).alias(name)
        for name in GOLD_STAR_COLUMNS
    ]
    estimated_total = sum(col(name) for name in GOLD_STAR_COLUMNS)
    metrics_by_star = {
        star: {
            "estimated_reviews": col(name),
            "review_share": try_divide(name, estimated_total),
        }
        for star, name in zip(STARS, GOLD_STAR_COLUMNS)
    }
    return (
        reviewed.groupBy(*CATEGORY_DATE)
        .agg(*estimates)
        .select(*CATEGORY_DATE, explode_labelled_rows("stars", metrics_by_star))
    )
