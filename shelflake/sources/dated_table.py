"""File-based storage for layer tables, partitioned by scrape date."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from shelflake.schemas import to_ddl
from shelflake.sources.catalog_entry import CatalogEntry
from shelflake.sources.files import Folder, one_listing_task_per_core
from shelflake.sources.journal import Journal, new_token
from shelflake.sources.tables import create_empty_df

# Data is published by moving files into the table, which would bypass a format's transaction log.
FORMATS = ("parquet", "orc")
DEFAULT_FORMAT = "parquet"
PARTITION = "scrape_date"

# Spark's readers skip directories whose name starts with an underscore.
_STAGING_DIR = "_staging"
_SUPERSEDED_DIR = "_superseded"
_STREAM_METADATA_DIR = "_spark_metadata"


def cluster_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date to avoid small files, while still splitting large dates across tasks.

    Data read from another date-partitioned table is already clustered and can skip this shuffle.
    """
    return df.hint("rebalance", PARTITION)


def collect_scrape_dates(df: DataFrame) -> list[date]:
    """Collect the distinct scrape dates, sorted. The result is small: at most one value per day."""
    return sorted(row[0] for row in df.select(PARTITION).distinct().collect())


def filter_by_dates(df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter to the given dates. Other partitions of a persisted table are pruned."""
    return df.filter(col(PARTITION).isin(*map(date.isoformat, dates)))


class DatePartitionedTable:
    """A table that is written either by batch jobs or by one stream, and read by both.

    ``columns`` maps names to types in the table's column order. Once the table is registered under
    ``catalog_name``, every batch write keeps the catalog entry and its dependent views up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        storage_format: str = DEFAULT_FORMAT,
        catalog_name: str | None = None,
    ) -> None:
        if storage_format not in FORMATS:
            raise ValueError(f"the storage format must be one of {', '.join(FORMATS)}")
        self.spark = spark
        self.folder = Folder(spark, path)
        self.columns = columns
        self.format = storage_format
        # Spark puts partition columns last, and a stream fails if its schema uses another order.
        data_columns = {
            name: data_type for name, data_type in columns.items() if name != PARTITION
        }
        self.stored_schema = to_ddl({**data_columns, PARTITION: "date"})
        self.entry = catalog_name and CatalogEntry(
            spark, catalog_name, self.folder, PARTITION
        )

    @property
    def path(self) -> str:
        """The table location as a fully qualified URI."""
        return self.folder.path

    def is_stream_output(self) -> bool:
        """Return whether the table has the metadata log of a streaming file sink."""
        return self.folder.exists(_STREAM_METADATA_DIR)

    def dates(self) -> list[date]:
        """Return the sorted partition dates, using only directory names."""
        prefix = f"{PARTITION}="
        partitions = (name for name in self.folder.names() if name.startswith(prefix))
        return [date.fromisoformat(name.removeprefix(prefix)) for name in partitions]

    def register(self) -> DataFrame:
        """Create or refresh the catalog entry, then read the table through the catalog."""
        self.entry.register(self.stored_schema, self.format)
        # Readers discover a streaming sink's files from its metadata log, not from the catalog.
        self.entry.refresh([] if self.is_stream_output() else self.dates())
        return self.spark.table(self.entry.name).select(*self.columns)

    def read(self, skip_lost_files: bool = False) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written.

        A missing file listed in the sink's metadata log fails the read unless ``skip_lost_files``
        is set.
        """
        if not self.folder.exists():
            return create_empty_df(self.spark, to_ddl(self.columns))
        reader = self.spark.read.format(self.format).schema(self.stored_schema)
        with one_listing_task_per_core(self.spark):
            return reader.load(self.path, ignoreMissingFiles=skip_lost_files).select(
                *self.columns
            )

    def read_stream(self) -> DataFrame:
        """Read the table as a stream that processes each new file once."""
        self.folder.create()
        reader = self.spark.readStream.format(self.format).schema(self.stored_schema)
        return reader.load(self.path).select(*self.columns)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends to the table with exactly-once semantics."""
        # The sink's metadata log would hide files written by earlier batch jobs from readers.
        if self.dates() and not self.is_stream_output():
            raise ValueError(
                f"{self.path} is written by batch jobs and takes no stream"
            )
        return (
            df.writeStream.format(self.format)
            .partitionBy(PARTITION)
            .option("path", self.path)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Use ``stage`` instead to avoid duplicates when retrying after a failure."""
        self._writer(df).mode("append").save(self.path)
        self._update_catalog()

    def append_staged(self, df: DataFrame) -> None:
        """Append via staging, so a failed write's unpublished files never leak into a later one."""
        token = new_token()
        for day in self.stage(df, token).dates():
            self._publish(token, f"{PARTITION}={day}")
        self._update_catalog()

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df`` and leave all others unchanged.

        An interrupted write can leave a partition empty, so use only on tables that can be rebuilt.
        """
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)
        self._update_catalog()

    def supersede_dates(self, df: DataFrame) -> None:
        """Like ``replace_dates``, but an interruption may leave duplicates and never loses data.

        New files are published to each partition first. The old ones are then archived.
        """
        token = new_token()
        for day in self.stage(df, token).dates():
            partition = f"{PARTITION}={day}"
            old_files = self.folder.names(partition)
            self._publish(token, partition)
            for name in old_files:
                self.folder.move(
                    f"{partition}/{name}", f"{_SUPERSEDED_DIR}/{partition}/{name}"
                )
        self._update_catalog()

    def set_aside(self, dates: Collection[date]) -> None:
        """Archive the files for ``dates``, removing them from the table without deleting them."""
        for day in set(dates).intersection(self.dates()):
            partition = f"{PARTITION}={day}"
            for name in self.folder.names(partition):
                self.folder.move(
                    f"{partition}/{name}", f"{_SUPERSEDED_DIR}/{partition}/{name}"
                )

    def stage(self, df: DataFrame, token: str) -> DatePartitionedTable:
        """Write ``df`` to a staging directory hidden from readers and return the staged table.

        The data is published once ``token`` is committed to a journal; see ``publish_committed``.
        """
        self._refuse_stream_output()
        staged_table = DatePartitionedTable(
            self.spark,
            self.folder / f"{_STAGING_DIR}/{token}",
            self.columns,
            self.format,
        )
        staged_table.append(df)
        return staged_table

    def publish_committed(self, journal: Journal) -> None:
        """Move the files staged for the journal's latest commit into the table.

        Jobs also call this on startup to complete an interrupted publish.
        """
        commits = journal.commits()
        if not commits:
            return
        token = commits[-1].token
        for name in self.folder.names(f"{_STAGING_DIR}/{token}"):
            if name.startswith(PARTITION):
                self._publish(token, name)
        self._update_catalog()

    def _update_catalog(self) -> None:
        if self.entry and self.entry.is_registered():
            self.entry.refresh(self.dates())

    def _publish(self, token: str, partition: str) -> None:
        staging_path = f"{_STAGING_DIR}/{token}/{partition}"
        if not self.folder.exists(partition):
            self.folder.move(staging_path, partition)
            return
        for name in self.folder.names(staging_path):
            self.folder.move(f"{staging_path}/{name}", f"{partition}/{name}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self._refuse_stream_output()
        return df.write.format(self.format).partitionBy(PARTITION)

    def _refuse_stream_output(self) -> None:
        # Batch writes bypass the streaming sink's metadata log, so readers would never see them.
        if self.is_stream_output():
            raise ValueError(
                f"{self.path} is written by a stream and takes no batch writes"
            )
