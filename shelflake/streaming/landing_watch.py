"""Stream raw records from the landing directory and record an outcome for every file.

Spark's file source tracks files by path only, so it would never reprocess a rejected file after it
is fixed. Instead, each poll appends new files, and files modified since their rejection, to an
outcomes table, and the stream reads the accepted files from that table. Entries are independent,
so an interrupted poll neither loses nor duplicates any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, when
from pyspark.sql.streaming import StreamingQuery

from shelflake.lake import ingest
from shelflake.lake.layout import Lake
from shelflake.sources import landing
from shelflake.sources.files import Folder
from shelflake.sources.journal import new_token
from shelflake.sources.tables import create_empty_df

POLL_INTERVAL_SECONDS = 60


class LandingWatcher:
    """Polls a landing directory for one lake, with up to ``files_per_batch`` files per batch."""

    def __init__(
        self, lake: Lake, landing_dir: str, files_per_batch: int = ingest.FILES_PER_LOAD
    ) -> None:
        self.lake = lake
        self.landing_dir = landing_dir
        self.files_per_batch = files_per_batch
        Folder(lake.spark, landing_dir).create()
        _outcome_folder(lake).create()

    def look(self) -> ingest.IngestReport:
        """Accept or reject files that arrived since the last poll, regardless of their age."""
        ledger_df = _read_watched_files(self.lake)
        report = ingest.IngestReport()
        pending_df = ingest.filter_pending_files(
            landing.list_files(self.lake.spark, self.landing_dir), ledger_df
        )
        entries_df = ingest.build_ledger_entries(
            pending_df, self.landing_dir, ingest.next_run_no(ledger_df)
        )
        if file_count := report.add(entries_df):
            self._record(entries_df.coalesce(-(-file_count // self.files_per_batch)))
        return report

    def keep_looking(
        self, query: StreamingQuery, seconds: int = POLL_INTERVAL_SECONDS
    ) -> None:
        """Poll the directory at the given interval until the query reading its records stops."""
        self.look()
        while not query.awaitTermination(seconds):
            self.look()

    def records(self) -> DataFrame:
        """Stream records from accepted files, with ``file_path`` and the raw columns as strings."""
        reader = self.lake.spark.readStream.schema(ingest.LEDGER_SCHEMA)
        entries_df = reader.option("maxFilesPerTrigger", 1).parquet(
            _outcome_folder(self.lake).path
        )
        return ingest.read_accepted_records(entries_df, self.landing_dir)

    def _record(self, entries_df: DataFrame) -> None:
        """Write entries via staging; a direct append would also commit an aborted write's files."""
        folder = _outcome_folder(self.lake)
        staging_dir = f"_staging/{new_token()}"
        entries_df.write.option("maxRecordsPerFile", self.files_per_batch).parquet(
            folder / staging_dir
        )
        for name in folder.names(staging_dir):
            if name.endswith(".parquet"):
                folder.move(f"{staging_dir}/{name}", name)


def file_outcomes(lake: Lake) -> DataFrame:
    """Return each file's outcome per streaming or batch run: ``loaded`` or the rejection reason."""
    entries_df = _read_watched_files(lake).unionByName(ingest.get_ledger(lake).read())
    outcome = when(col("status") == "ok", "loaded").otherwise(col("status"))
    return entries_df.select("file_path", "run_no", outcome.alias("outcome"))


def build_file_report(lake: Lake) -> DataFrame:
    """Return the first outcome, final outcome and bronze row count for each landing file."""
    outcomes_df = (
        file_outcomes(lake)
        .groupBy("file_path")
        .agg(
            min_by("outcome", "run_no").alias("first_outcome"),
            max_by("outcome", "run_no").alias("final_outcome"),
        )
    )
    joined_df = outcomes_df.join(
        lake.bronze.read().groupBy("file_path").count(), "file_path", "left"
    )
    return joined_df.select(
        *outcomes_df.columns, coalesce("count", lit(0)).alias("bronze_rows")
    )


def _outcome_folder(lake: Lake) -> Folder:
    return Folder(lake.spark, f"{lake.state}/file_outcomes")


def _read_watched_files(lake: Lake) -> DataFrame:
    folder = _outcome_folder(lake)
    if not folder.names():
        return create_empty_df(lake.spark, ingest.LEDGER_SCHEMA)
    return lake.spark.read.schema(ingest.LEDGER_SCHEMA).parquet(folder.path)
