"""Named queries over product history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.history import assortment, demand, price_index, price_moves
from shelflake.history.price_versions import PriceHistory
from shelflake.history.product_catalog import ProductCatalog
from shelflake.plans import inputs
from shelflake.plans.bronze import to_bronze
from shelflake.plans.silver import to_silver
from shelflake.sources.replay import deliveries
from shelflake.sources.scratch import create_scratch_folder


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product catalog from the initial batch, then upsert the later batch."""
    catalog = ProductCatalog(spark, create_scratch_folder(spark, "catalog"))
    for batch in deliveries(inputs.raw(spark, data_dir), "arrived_at"):
        catalog.merge(to_silver(to_bronze(batch)))
    return catalog.read()


def price_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price versions table from the initial batch, then merge the later batch."""
    history = PriceHistory(spark, create_scratch_folder(spark, "price_history"))
    for batch in deliveries(inputs.raw(spark, data_dir), "arrived_at"):
        history.merge(to_silver(to_bronze(batch)))
    return history.read()


def monthly_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly price series per product, forward-filled across missed crawls."""
    return price_moves.panel(inputs.load_monthly_prices(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change between consecutive observations of a product."""
    return price_moves.changes(inputs.load_monthly_prices(spark, data_dir))


def inflated_mrp_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find advertised discounts that come from an inflated list price rather than a price cut."""
    return price_moves.inflated_list_prices(inputs.load_monthly_prices(spark, data_dir))


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and dropped products per category between crawls."""
    return assortment.churn(inputs.load_monthly_prices(spark, data_dir))


def search_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with the largest month-over-month gains in search rank."""
    return assortment.rank_movers(inputs.bronze(spark, data_dir))


def repeat_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each category's result positions taken by sponsored repeats."""
    return assortment.repeat_placements(inputs.bronze(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of new products per category, by months listed."""
    return assortment.survival(inputs.load_monthly_prices(spark, data_dir))


def review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's review growth between observations, flagging drops and bursts."""
    return demand.review_growth(inputs.offers(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price elasticity of demand per category."""
    return demand.price_elasticity(inputs.offers(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained like-for-like monthly price index per category."""
    return price_index.chained_index(inputs.load_monthly_prices(spark, data_dir))


def quality_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly price index per category on all observations, controlling for product mix."""
    return price_index.fixed_effects_index(inputs.load_monthly_prices(spark, data_dir))
