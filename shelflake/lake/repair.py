"""Repair lake layers by rewriting only the affected scrape dates."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, xxhash64

from shelflake.lake.layout import Lake
from shelflake.plans.gold import to_gold
from shelflake.plans.silver import to_silver
from shelflake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from shelflake.sources.dated_table import (
    cluster_by_date,
    collect_scrape_dates,
    filter_by_dates,
)
from shelflake.sources.scratch import materialize


def deduplicate_bronze(lake: Lake) -> DataFrame:
    """Deduplicate bronze in place and return the distinct rows with a ``copies`` count.

    Dates without duplicates are not rewritten. A row found in several files keeps the smallest
    ``file_path``. If interrupted, rerun to recover.
    """
    grouped = lake.bronze.read().groupBy(*BRONZE_SCHEMA)
    distinct_df = materialize(
        grouped.agg(F.min("file_path").alias("file_path"), count("*").alias("copies"))
    )
    affected_dates = collect_scrape_dates(distinct_df.filter("copies > 1"))
    if affected_dates:
        lake.bronze.supersede_dates(
            cluster_by_date(filter_by_dates(distinct_df, affected_dates).drop("copies"))
        )
    return distinct_df.drop("file_path")


def find_stale_dates(
    lake: Lake, candidate_dates: Collection[date] | None = None
) -> list[date]:
    """Return the dates for which silver or gold is out of sync with bronze.

    Dates are compared by checksum (the sum of their row hashes) to avoid shuffling rows. Pass
    ``candidate_dates`` to scan and check only the dates affected by late-arriving files.
    """
    expected_df = to_silver(lake.bronze.read()).withColumn(
        "silver", _row_hash(SILVER_SCHEMA)
    )
    hash_dfs = [
        to_gold(expected_df, keep=["silver"]).select(
            "scrape_date", "silver", _row_hash(GOLD_SCHEMA), lit(True)
        ),
        lake.silver.read().select(
            "scrape_date", -_row_hash(SILVER_SCHEMA), lit(0), lit(False)
        ),
        lake.gold.read().select(
            "scrape_date", lit(0), -_row_hash(GOLD_SCHEMA), lit(False)
        ),
    ]
    combined_df = reduce(DataFrame.union, hash_dfs).toDF(
        "scrape_date", "silver", "gold", "is_due"
    )
    if candidate_dates is not None:
        combined_df = filter_by_dates(combined_df, candidate_dates)
    is_stale = expr("any(is_due) AND (sum(silver) <> 0 OR sum(gold) <> 0)")
    return collect_scrape_dates(
        combined_df.groupBy("scrape_date").agg(is_stale.alias("stale")).filter("stale")
    )


def backfill(lake: Lake, candidate_dates: Collection[date] | None = None) -> list[date]:
    """Rebuild stale silver and gold dates from bronze and return the rebuilt dates.

    Staleness is derived from the tables alone, so the backfill is idempotent: a rerun resumes an
    interrupted run and is a no-op after a successful one.
    """
    stale_dates = find_stale_dates(lake, candidate_dates)
    if stale_dates:
        lake.silver.replace_dates(
            to_silver(filter_by_dates(lake.bronze.read(), stale_dates))
        )
        lake.gold.replace_dates(
            to_gold(filter_by_dates(lake.silver.read(), stale_dates))
        )
    return stale_dates


def _row_hash(columns: Collection[str]) -> Column:
    """Hash ``columns`` along with their null flags, because Spark's hash skips nulls."""
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
