"""Assemble each crawl run's raw listing records and write them as that run's CSV output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    size,
    substring_index,
)

from shelflake.crawl.extract import card_histograms, explode_cards, with_cards
from shelflake.functions.dates import format_run_timestamp, run_file_name
from shelflake.functions.stars import EMPTY_HISTOGRAM
from shelflake.operators.lookup import attach
from shelflake.operators.running import with_offset
from shelflake.schemas import RAW_COLUMNS, RAW_HEADERS, to_ddl
from shelflake.sources.exports import csv_writer, read_csv
from shelflake.sources.files import Folder
from shelflake.sources.journal import new_token
from shelflake.sources.landing import list_files
from shelflake.sources.scratch import materialize

_RUN_PARTITION_PREFIX = "file_name="
_SEARCH_KEYS = ["run_timestamp", "category"]
_PAGE_ORDER = ["page_no", "page_id"]
_CARD_KEYS = ["page_id", "card_no"]


def build_run_records(pages: DataFrame, popovers: DataFrame) -> DataFrame:
    """Build one raw record per product card, with the ``file_name`` of its run.

    ``product_id`` is the card's position within its run and category. It is derived from a running
    total of per-page card counts, which avoids sorting the cards.
    """
    run_timestamp = format_run_timestamp(col("run_ended_at")).alias("run_timestamp")
    parsed_pages = with_cards(
        pages.select(run_timestamp, "category", *_PAGE_ORDER, "html")
    )
    cards = (
        explode_cards(parsed_pages)
        .join(_compute_card_positions(parsed_pages), _CARD_KEYS)
        .join(card_histograms(popovers), _CARD_KEYS, "left")
    )
    return cards.withColumns(
        {
            "file_name": run_file_name(col("run_timestamp")),
            "star_rating_percentage": coalesce(
                "star_rating_percentage", lit(EMPTY_HISTOGRAM)
            ),
        }
    ).select("file_name", *RAW_COLUMNS)


def write_runs(records: DataFrame, path: str) -> None:
    """Write one ``file_name=<run>.csv`` partition per run under ``path``, which must not exist.

    Each run is a single CSV file in search result order. A run too large for one task is split
    into several part files, each with a header.
    """
    rebalanced = records.hint("rebalance", "file_name")
    ordered = rebalanced.sortWithinPartitions(
        "file_name", "category", length("product_id"), "product_id"
    )
    csv_writer(ordered.withColumnsRenamed(RAW_HEADERS)).partitionBy("file_name").save(
        path
    )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned CSV output of ``write_runs``."""
    schema = to_ddl(dict.fromkeys([*RAW_HEADERS.values(), "file_name"], "string"))
    records = read_csv(spark, path, schema, lineSep="\n")
    return records.toDF(*RAW_COLUMNS, "file_name").select("file_name", *RAW_COLUMNS)


def land_new_runs(pages: DataFrame, popovers: DataFrame, landing_dir: str) -> int:
    """Write each run not yet in the landing folder as ``<run>.csv``; return the number of new runs.

    Each file is published atomically and never overwritten. Additional parts of a very large run
    are named ``<run>_2.csv`` and so on, and are published before the first part.
    """
    folder = Folder(pages.sparkSession, landing_dir)
    folder.create()
    staging_dir = f"_staging/{new_token()}"
    write_runs(
        build_run_records(_filter_unlanded_pages(pages, folder), popovers),
        folder / staging_dir,
    )
    run_dirs = [
        name
        for name in folder.names(staging_dir)
        if name.startswith(_RUN_PARTITION_PREFIX)
    ]
    for run_dir in run_dirs:
        stem = run_dir.removeprefix(_RUN_PARTITION_PREFIX).removesuffix(".csv")
        first_part, *extra_parts = folder.names(f"{staging_dir}/{run_dir}")
        for part_no, part in enumerate(extra_parts, start=2):
            folder.move(f"{staging_dir}/{run_dir}/{part}", f"{stem}_{part_no}.csv")
        folder.move(f"{staging_dir}/{run_dir}/{first_part}", f"{stem}.csv")
    return len(run_dirs)


def _filter_unlanded_pages(pages: DataFrame, folder: Folder) -> DataFrame:
    files = list_files(pages.sparkSession, folder.path)
    landed_files = files.select(
        substring_index("file_path", "/", -1).alias("file_name")
    )
    file_name = run_file_name(format_run_timestamp(col("run_ended_at")))
    keyed_pages = pages.withColumn("file_name", file_name)
    return attach(
        keyed_pages, landed_files, ["file_name"], spread_by="page_id", how="left_anti"
    )


def _compute_card_positions(pages: DataFrame) -> DataFrame:
    counts = materialize(
        pages.select(*_SEARCH_KEYS, *_PAGE_ORDER, size("cards").alias("count"))
    )
    return (
        with_offset(counts.filter("count > 0"), _SEARCH_KEYS, _PAGE_ORDER, col("count"))
        .withColumn("card_no", explode(sequence(lit(1), "count")))
        .selectExpr(*_CARD_KEYS, "string(offset + card_no) AS product_id")
    )
