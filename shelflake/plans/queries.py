"""Named queries for the monthly offers and the legacy exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.plans import inputs, legacy
from shelflake.sources.exports import csv_writer
from shelflake.sources.scratch import create_scratch_folder
from shelflake.sources.tables import read_table


def product_monthly_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated, sponsored and re-crawled listings to one per product and month."""
    return inputs.offers(spark, data_dir)


def legacy_export_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the legacy exports, write them as CSV and return the rows written."""
    cleaned = legacy.clean_exports(read_table(spark, data_dir, "legacy_listings"))
    csv_writer(cleaned).save(f"{create_scratch_folder(spark, 'exports')}/cleaned")
    return cleaned


def legacy_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the crawl history and the legacy exports into one raw table."""
    exports = read_table(spark, data_dir, "legacy_listings")
    return legacy.union_crawl_and_legacy(inputs.raw(spark, data_dir), exports)
