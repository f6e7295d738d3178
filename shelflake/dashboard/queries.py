"""Named queries for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.dashboard import market_figures, mart_figures, summaries
from shelflake.plans import inputs
from shelflake.sources.scratch import create_scratch_folder


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs per category and scrape date."""
    return mart_figures.headline_figures(inputs.gold(spark, data_dir))


def top_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest percentage discounts per category in the latest snapshot."""
    return mart_figures.deepest_discounts(inputs.latest_gold(spark, data_dir))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per category and price band in the latest snapshot."""
    return mart_figures.price_histogram(inputs.latest_gold(spark, data_dir))


def category_star_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each category's reviews by star rating."""
    return mart_figures.star_mix(inputs.gold(spark, data_dir))


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate products, purchases and estimated revenue by category and month, with subtotals."""
    return market_figures.sales_rollup(inputs.offers(spark, data_dir))


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and month."""
    return market_figures.top_sellers(inputs.offers(spark, data_dir))


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's share of listings and purchases per category and month."""
    return market_figures.brand_shares(inputs.offers(spark, data_dir))


def discount_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between discount and log purchases per category."""
    return market_figures.discount_effect(inputs.offers(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's price outliers, which are mostly scraping errors or accessories."""
    return market_figures.outlying_prices(inputs.load_monthly_prices(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store title sketches per category and month, and estimate product counts from them."""
    sketches = summaries.TitleSketches(
        spark, create_scratch_folder(spark, "title_sketches")
    )
    sketches.add(inputs.silver(spark, data_dir))
    return sketches.distinct_titles()


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price percentiles over the full history, for budget sliders."""
    return summaries.price_percentiles(inputs.gold(spark, data_dir))


def frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent title words per category, as candidates for dashboard filters."""
    return summaries.frequent_words(inputs.silver(spark, data_dir))
