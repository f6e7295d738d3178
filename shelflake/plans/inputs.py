"""Compute each layer directly from a data folder's crawl history, without intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelflake.functions.dates import month_start
from shelflake.plans import offers as offer_plans
from shelflake.plans.bronze import to_bronze
from shelflake.plans.gold import get_latest_snapshot, to_gold
from shelflake.plans.silver import to_silver
from shelflake.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawl history."""
    return read_table(spark, data_dir, "raw_listings")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with their scrape date."""
    return to_bronze(raw(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned listings."""
    return to_silver(bronze(spark, data_dir))


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard mart."""
    return to_gold(silver(spark, data_dir))


def offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one offer per product and month."""
    return offer_plans.build_monthly_offers(silver(spark, data_dir))


def load_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price and list price per product and month."""
    return offer_plans.build_monthly_prices(silver(spark, data_dir))


def latest_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot. Older data is cleaned only if the last crawl yields no rows."""
    records = bronze(spark, data_dir)
    latest_day = to_gold(to_silver(_filter_latest_period(records, lambda day: day)))
    return (
        get_latest_snapshot(to_gold(to_silver(records)))
        if latest_day.isEmpty()
        else latest_day
    )


def current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's offers. Older data is cleaned only if the last month has none."""
    records = bronze(spark, data_dir)
    latest_month = to_silver(_filter_latest_period(records, month_start))
    if offer_plans.select_valid_listings(latest_month).isEmpty():
        return offer_plans.current_offers(to_silver(records))
    return offer_plans.build_monthly_offers(latest_month)


def _filter_latest_period(
    records: DataFrame, truncate: Callable[[Column], Column]
) -> DataFrame:
    """Filter on the stored timestamp string so that predicate pushdown skips older row groups."""
    period_start = records.agg(truncate(F.max("scrape_date")).cast("string")).first()[0]
    return records.filter(col("run_timestamp") >= period_start)
