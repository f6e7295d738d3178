"""Named queries that train and apply models on the listings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.models import (
    categories,
    fair_price,
    outlook,
    segments,
    star_shares,
    tiers,
)
from shelflake.plans import inputs
from shelflake.plans.offers import select_valid_listings
from shelflake.sources.tables import read_table

# Title-based models are trained on the months before this date and evaluated on later products.
HOLDOUT_START_DATE = date(2026, 3, 1)


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new product's actual price and the fair price predicted from its description."""
    return fair_price.predict_new_product_prices(
        inputs.offers(spark, data_dir), HOLDOUT_START_DATE
    )


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for the uncategorised legacy exports and for a holdout set."""
    exports = read_table(spark, data_dir, "legacy_listings")
    listings = select_valid_listings(inputs.silver(spark, data_dir))
    return categories.categorise_exports(listings, exports, HOLDOUT_START_DATE)


def purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current product's purchases from its past demand and latest price."""
    return outlook.forecast_purchases(inputs.offers(spark, data_dir))


def price_drop_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a product's price drops by at least 5% next month."""
    return outlook.predict_price_drop_probabilities(inputs.offers(spark, data_dir))


def star_histogram_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the star distribution for each rating and review count in the latest snapshot."""
    return star_shares.estimate_star_shares(inputs.gold(spark, data_dir))


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current product to a market segment."""
    return segments.segment_offers(inputs.current_offers(spark, data_dir))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current product to a price tier within its category."""
    return tiers.assign_tiers(inputs.current_offers(spark, data_dir))
