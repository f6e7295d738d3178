"""Chained streaming jobs for the bronze, silver and gold layers.

Each layer streams the upstream layer's files with its own checkpoint and no date high-water mark,
so late files and repeat crawls on the same day need no special handling. Spark's file sink makes
every append exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import DataStreamWriter

from shelflake.crawl.run_files import land_new_runs
from shelflake.lake import catalog
from shelflake.lake.ingest import FILES_PER_LOAD, IngestReport
from shelflake.lake.layout import Lake
from shelflake.operators.lookup import attach
from shelflake.plans.bronze import to_bronze
from shelflake.plans.gold import to_gold
from shelflake.plans.silver import to_silver
from shelflake.schemas import BRONZE_SCHEMA
from shelflake.sources.dated_table import (
    DatePartitionedTable,
    cluster_by_date,
    collect_scrape_dates,
    filter_by_dates,
)
from shelflake.sources.scratch import materialize
from shelflake.streaming.landing_watch import LandingWatcher
from shelflake.streaming.runner import catch_up, for_each_batch


def run_crawl(
    lake: Lake, pages: DataFrame, popovers: DataFrame, landing_dir: str
) -> IngestReport:
    """Run the monthly pipeline: land each new crawl run as a CSV file and load it into the mart."""
    land_new_runs(pages, popovers, landing_dir)
    return run_all_layers(lake, landing_dir)


def run_all_layers(
    lake: Lake,
    landing_dir: str,
    files_per_batch: int = FILES_PER_LOAD,
    drop_repeats: bool = False,
) -> IngestReport:
    """Process new landing files through all layers, then register the tables and the view.

    Rejected files are recorded with a reason and retried once modified. ``drop_repeats``
    deduplicates records in bronze and must have the same value for every run on a given lake.
    """
    report = stream_landing_to_bronze(lake, landing_dir, files_per_batch, drop_repeats)
    stream_bronze_to_gold(lake)
    catalog.register_all(lake)
    return report


def stream_landing_to_bronze(
    lake: Lake,
    landing_dir: str,
    files_per_batch: int = FILES_PER_LOAD,
    drop_repeats: bool = False,
) -> IngestReport:
    """Stream each available landing CSV file into bronze exactly once, then stop."""
    watcher = LandingWatcher(lake, landing_dir, files_per_batch)
    build_writer = unseen_records_to_bronze if drop_repeats else records_to_bronze
    writer = build_writer(lake, watcher.records())
    report = watcher.look()
    catch_up(writer)
    return report


def stream_bronze_to_gold(lake: Lake) -> None:
    """Incrementally update silver from bronze, then gold from silver."""
    catch_up(bronze_to_silver(lake))
    catch_up(silver_to_gold(lake))


def records_to_bronze(lake: Lake, raw: DataFrame) -> DataStreamWriter:
    """Build a writer that adds the scrape date to raw records and appends them to bronze."""
    return _build_append_writer(
        lake, "bronze", lake.bronze, cluster_by_date(_to_bronze_with_file_path(raw))
    )


def bronze_to_silver(lake: Lake) -> DataStreamWriter:
    """Build a writer that cleans new bronze rows and appends them to silver."""
    return _build_append_writer(
        lake, "silver", lake.silver, to_silver(lake.bronze.read_stream())
    )


def silver_to_gold(lake: Lake) -> DataStreamWriter:
    """Build a writer that transforms new silver rows and appends them to the gold mart."""
    return _build_append_writer(
        lake, "gold", lake.gold, to_gold(lake.silver.read_stream())
    )


def unseen_records_to_bronze(lake: Lake, raw: DataFrame) -> DataStreamWriter:
    """Build a writer that appends only records not already in bronze, regardless of their age.

    Records are deduplicated against bronze itself. A state store would have to retain every row
    indefinitely, whereas duplicates can only occur within the same date partition and run. A batch
    replayed after a restart skips the rows it already wrote and appends the rest.
    """

    def append_new_records(batch_df: DataFrame, _: int) -> None:
        deduped_df = materialize(
            batch_df.groupBy(*BRONZE_SCHEMA).agg(F.min("file_path").alias("file_path"))
        )
        if lake.bronze.dates():
            deduped_df = _exclude_existing_rows(lake.bronze, deduped_df)
        lake.bronze.append_staged(cluster_by_date(deduped_df))

    return for_each_batch(
        _to_bronze_with_file_path(raw),
        append_new_records,
        _checkpoint_path(lake, "bronze"),
    )


def _to_bronze_with_file_path(raw: DataFrame) -> DataFrame:
    """Convert raw records to bronze rows with ``file_path`` (null if there is no source file)."""
    if "file_path" not in raw.columns:
        raw = raw.withColumn("file_path", lit(None).cast("string"))
    return to_bronze(raw, keep=["file_path"])


def _exclude_existing_rows(bronze: DatePartitionedTable, rows: DataFrame) -> DataFrame:
    runs_df = rows.select("run_timestamp").distinct()
    pruned_df = filter_by_dates(bronze.read(), collect_scrape_dates(rows))
    existing_df = attach(pruned_df, runs_df, ["run_timestamp"], spread_by="product_id")
    # Join on a struct for null-safe equality.
    join_key = struct(*BRONZE_SCHEMA).alias("row")
    new_df = rows.select("file_path", join_key).join(
        existing_df.select(join_key), "row", "left_anti"
    )
    return new_df.select("file_path", "row.*")


def _build_append_writer(
    lake: Lake, layer: str, table: DatePartitionedTable, rows: DataFrame
) -> DataStreamWriter:
    return table.stream_writer(rows).option(
        "checkpointLocation", _checkpoint_path(lake, layer)
    )


def _checkpoint_path(lake: Lake, layer: str) -> str:
    return f"{lake.state}/{layer}_stream"
