"""Named queries that run the lake's batch jobs.

Each query builds a scratch lake from the input tables, runs its job, and returns the stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shelflake.lake import catalog, full_load, incremental, ingest, repair
from shelflake.lake.layout import Lake, scratch_lake
from shelflake.plans import inputs
from shelflake.plans.bronze import to_bronze
from shelflake.plans.gold import to_gold
from shelflake.plans.silver import to_silver
from shelflake.sources import replay
from shelflake.sources.dated_table import cluster_by_date, collect_scrape_dates
from shelflake.sources.scratch import materialize, create_scratch_folder
from shelflake.sources.tables import read_table


def bronze_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full crawl history into bronze, dropping records without a valid timestamp."""
    return _build_lake_with_bronze(spark, data_dir).bronze.read().drop("file_path")


def bronze_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files into bronze, skipping those already in the ledger."""
    lake = scratch_lake(spark)
    files = read_table(spark, data_dir, "landing_files")
    landing_dir = replay.unpack_landing_files(
        files, create_scratch_folder(spark, "landing")
    )
    ingest.import_ledger(lake, read_table(spark, data_dir, "ingest_ledger"))
    ingest.ingest_new_files(lake, landing_dir)
    return lake.bronze.read()


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver by cleaning the stored bronze table and casting its columns."""
    lake = _build_lake_with_bronze(spark, data_dir)
    full_load.build_silver(lake)
    return lake.silver.read()


def silver_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental silver load and return the appended rows with the new watermark."""
    lake = _build_lake_with_bronze(spark, data_dir)
    incremental.import_watermark(
        lake, "silver", read_table(spark, data_dir, "layer_marks")
    )
    watermark = incremental.run_silver(lake)
    return lake.silver.read().withColumn("new_mark", lit(watermark))


def gold_dashboard_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the dashboard mart from the registered silver table."""
    return full_load.build_gold(_build_lake_with_silver(spark, data_dir))


def gold_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental gold load and return the appended rows with the new watermark."""
    lake = _build_lake_with_silver(spark, data_dir)
    incremental.import_watermark(
        lake, "gold", read_table(spark, data_dir, "layer_marks")
    )
    watermark = incremental.run_gold(lake)
    return spark.table(lake.gold.entry.name).withColumn("new_mark", lit(watermark))


def gold_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mart's latest partition through the catalog view."""
    lake = scratch_lake(spark)
    catalog.register_gold(lake)
    lake.gold.append(
        to_gold(to_silver(cluster_by_date(inputs.bronze(spark, data_dir))))
    )
    return catalog.read_latest_view(lake)


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and view available to dashboards, with their columns and row counts."""
    lake = _build_lake_with_silver(spark, data_dir)
    full_load.build_gold(lake)
    return catalog.describe_database(spark, lake.database)


def bronze_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze after repeated loads and return each row with its occurrence count."""
    return repair.deduplicate_bronze(_build_lake_with_bronze(spark, data_dir))


def late_partition_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial batch, backfill late data, and compare gold partitions before and after."""
    lake = scratch_lake(spark)
    initial_batch, late_batch = replay.deliveries(
        inputs.raw(spark, data_dir), "arrived_at"
    )
    full_load.append_history(lake, initial_batch)
    full_load.build_silver(lake)
    lake.gold.append(to_gold(lake.silver.read()))
    stats_before = materialize(
        lake.gold.read().groupBy("scrape_date").agg(count("*").alias("rows_before"))
    )

    full_load.append_history(lake, late_batch)
    repair.backfill(lake, collect_scrape_dates(to_bronze(late_batch)))

    stats_after = (
        lake.gold.read()
        .groupBy("scrape_date")
        .agg(
            count("*").alias("rows_after"), F.sum("current_price").alias("price_total")
        )
    )
    rows_before = coalesce("rows_before", lit(0))
    action = (
        when(rows_before == 0, "added")
        .when(rows_before == col("rows_after"), "untouched")
        .otherwise("rebuilt")
    )
    return stats_after.join(stats_before, "scrape_date", "left").select(
        "scrape_date",
        action.alias("action"),
        rows_before.alias("rows_before"),
        "rows_after",
        "price_total",
    )


def _build_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    lake = scratch_lake(spark)
    full_load.append_history(lake, inputs.raw(spark, data_dir))
    return lake


def _build_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = scratch_lake(spark)
    full_load.load_silver(lake, inputs.raw(spark, data_dir))
    return lake
