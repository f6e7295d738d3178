"""Register a date-partitioned directory as an external table in the Spark catalog."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from urllib.parse import unquote

from pyspark.sql import SparkSession

from shelflake.sources.files import Folder


def quote_identifier(*parts: str) -> str:
    """Quote a multipart catalog identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogEntry:
    """The external table ``name`` located at ``folder``. It may not be registered yet."""

    def __init__(
        self, spark: SparkSession, name: str, folder: Folder, partition: str
    ) -> None:
        self.spark = spark
        self.name = name
        self.folder = folder
        self.partition = partition

    def register(self, schema: str, storage_format: str) -> None:
        """Create the table if missing. Raise ``ValueError`` if it exists at another location."""
        location = self._location()
        if location is None:
            self.folder.create()
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema}) USING {storage_format} "
                f"PARTITIONED BY ({self.partition}) LOCATION {quote_literal(self.folder.path)}"
            )
        elif location != unquote(self.folder.path):
            raise ValueError(f"{self.name} is already registered over {location}")

    def is_registered(self) -> bool:
        """Return whether the table exists in the catalog and points to this directory."""
        return self._location() == unquote(self.folder.path)

    def refresh(self, dates: Collection[date]) -> None:
        """Add missing partitions for ``dates`` and refresh the table so readers see new files."""
        existing_partitions = self._partitions() if dates else set()
        new_dates = [
            day for day in dates if f"{self.partition}={day}" not in existing_partitions
        ]
        if new_dates:
            partition_specs = " ".join(
                f"PARTITION ({self.partition} = '{day}')" for day in new_dates
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _partitions(self) -> set[str]:
        return {
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _location(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        location = next(row.data_type for row in details if row.col_name == "Location")
        return unquote(Folder(self.spark, location).path)
