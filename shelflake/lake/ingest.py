"""Ingest new landing files into bronze.

Each batch stages its rows, commits its files to the ledger, and only then publishes the rows to the
table. A failure before the commit has no effect; after the commit, the next run finishes
publishing.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelflake.lake.layout import Lake
from shelflake.plans.bronze import to_bronze
from shelflake.sources import landing
from shelflake.sources.dated_table import cluster_by_date
from shelflake.sources.journal import Journal, new_token
from shelflake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Process a backlog in batches of this many files to limit the work lost on failure.
FILES_PER_LOAD = 50_000

# The outcome for a file in run ``run_no``: ``status`` is ``ok`` or the rejection reason.
LEDGER_SCHEMA = f"{landing.FILE_SCHEMA}, status string, run_no bigint"


@dataclass
class IngestReport:
    """File counts for one ingestion run: loaded files, and rejected files by reason."""

    loaded: int = 0
    refused: Counter[str] = field(default_factory=Counter)

    def add(self, entries: DataFrame) -> int:
        """Add new ledger entries to the totals, log rejections, and return the entry count."""
        status_counts = (
            entries.groupBy("status").agg(count("*"), F.min("file_path")).collect()
        )
        for status, file_count, first_path in status_counts:
            if status == "ok":
                self.loaded += file_count
            else:
                self.refused[status] += file_count
                log.warning(
                    "refused as %s: %s and %d more", status, first_path, file_count - 1
                )
        return sum(file_count for _, file_count, _ in status_counts)


def get_ledger(lake: Lake) -> Journal:
    """Return the ledger that records the status of every file processed by a batch run."""
    return Journal(lake.spark, f"{lake.state}/ledger", LEDGER_SCHEMA)


def import_ledger(lake: Lake, loaded_files: DataFrame) -> None:
    """Mark each ``file_path`` as loaded without ingesting it, to migrate from another loader."""
    get_ledger(lake).commit(
        loaded_files.selectExpr("file_path", "'ok' AS status", "0L AS run_no")
    )


def ingest_new_files(
    lake: Lake, landing_dir: str, files_per_load: int = FILES_PER_LOAD
) -> IngestReport:
    """Append the records of all new CSV files in ``landing_dir`` to bronze, in path order.

    Files that are empty or have an invalid header are rejected without failing the run. They are
    recorded in the ledger and retried once they change. Nothing is written if no files are new.
    """
    ledger, report = get_ledger(lake), IngestReport()
    lake.bronze.publish_committed(ledger)
    files = landing.list_files(lake.spark, landing_dir)
    run_no = next_run_no(ledger.read())
    while True:
        pending = (
            filter_pending_files(files, ledger.read())
            .orderBy("file_path")
            .limit(files_per_load)
        )
        entries = build_ledger_entries(pending, landing_dir, run_no)
        file_count = report.add(entries)
        if file_count:
            token = new_token()
            bronze = to_bronze(
                read_accepted_records(entries, landing_dir), keep=["file_path"]
            )
            lake.bronze.stage(cluster_by_date(bronze), token)
            ledger.commit(entries.hint("rebalance"), token=token)
            lake.bronze.publish_committed(ledger)
        if file_count < files_per_load:
            return report


def filter_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Exclude files that were already loaded, or were rejected and have not changed since."""
    is_unchanged = (ledger.size == files.size) & (
        ledger.modified_at == files.modified_at
    )
    is_processed = (ledger.file_path == files.file_path) & (
        (ledger.status == "ok") | is_unchanged
    )
    return files.join(ledger, is_processed, "left_anti")


def next_run_no(ledger: DataFrame) -> int:
    """Return the ledger's next run number. Runs that find no new files are not counted."""
    return (ledger.agg(F.max("run_no")).first()[0] or 0) + 1


def build_ledger_entries(files: DataFrame, landing_dir: str, run_no: int) -> DataFrame:
    """Validate file headers, materializing the result so each status is evaluated only once."""
    checked_files = landing.check_headers(files, landing_dir)
    return materialize(checked_files.withColumn("run_no", lit(run_no).cast("bigint")))


def read_accepted_records(entries: DataFrame, landing_dir: str) -> DataFrame:
    """Read raw records from the files marked ``ok`` in a batch or stream of ledger entries."""
    chunks = landing.read_files(entries.filter("status = 'ok'"), landing_dir)
    return landing.parse_raw_records(landing.with_header(chunks))
