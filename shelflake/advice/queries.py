"""Named queries for buying advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.advice import assistant_mart, search, shortlists, timing, unit_prices
from shelflake.advice.full_advice import write_advice
from shelflake.lake.full_load import load_silver
from shelflake.lake.layout import scratch_lake
from shelflake.plans import inputs
from shelflake.sources.scratch import create_scratch_folder, write_scratch_table
from shelflake.sources.tables import read_table


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most-reviewed current products whose titles contain every requested keyword."""
    return search.search_titles(
        inputs.current_offers(spark, data_dir), _read_requests(spark, data_dir)
    )


def shopper_advice_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations and price verdicts for each request from the silver table."""
    lake = scratch_lake(spark)
    load_silver(lake, inputs.raw(spark, data_dir))
    path = f"{create_scratch_folder(spark, 'advice')}/answers"
    return write_advice(lake, _read_requests(spark, data_dir), path)


def weighted_rating_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top products by Bayesian average rating, weighted by review count."""
    return shortlists.rating_leaders(inputs.current_offers(spark, data_dir))


def price_rating_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's Pareto frontier over price, rating and review count."""
    return shortlists.unbeaten_offers(inputs.current_offers(spark, data_dir))


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current product to a cheaper one in its category rated at least as highly."""
    return shortlists.cheaper_alternatives(inputs.current_offers(spark, data_dir))


def buy_now_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's current price with its price history."""
    return timing.price_signals(inputs.load_monthly_prices(spark, data_dir))


def title_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sizes and capacities from each offer's title and compute unit prices."""
    return unit_prices.price_per_unit(inputs.load_monthly_prices(spark, data_dir))


def assistant_product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of product fact sheets used by the shopping assistant."""
    facts = assistant_mart.product_facts(inputs.silver(spark, data_dir))
    return write_scratch_table(facts, "assistant_mart")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shopper_requests")
