"""Store job state and upsert tables as numbered Parquet commits.

Each commit writes its rows to a separate directory and then creates an empty marker file. Readers
only see commits that have a marker, so an interrupted job leaves the previous state intact. Nothing
is ever overwritten. Each journal supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank

from shelflake.sources.files import Folder
from shelflake.sources.tables import create_empty_df

COMMIT_COLUMN = "commit_no"

# Compaction threshold. Readers open every commit since the last snapshot, so this bounds read cost.
COMMITS_PER_SNAPSHOT = 32

_MARKER_DIR = "commits"
_MARKER_NAME = re.compile(r"(\d+)-(\w+)\.(changes|snapshot)")


class Commit(NamedTuple):
    """Commit metadata. A snapshot contains the full table; the token names the data directory."""

    number: int
    is_snapshot: bool
    token: str


def new_token() -> str:
    """Generate a unique ID for a commit attempt."""
    return uuid.uuid4().hex


class Journal:
    """An append-only table whose commits are atomic and safe to retry."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first: the latest snapshot and all later commits."""
        markers = filter(
            None, map(_MARKER_NAME.fullmatch, self.folder.names(_MARKER_DIR))
        )
        commits = sorted(Commit(int(m[1]), m[3] == "snapshot", m[2]) for m in markers)
        start = max(
            (i for i, commit in enumerate(commits) if commit.is_snapshot), default=0
        )
        return commits[start:]

    def next_number(self) -> int:
        """Return the next available commit number."""
        commits = self.commits()
        return commits[-1].number + 1 if commits else 0

    def commit(
        self, rows: DataFrame, number: int | None = None, token: str | None = None
    ) -> None:
        """Append rows as the next commit.

        Streams pass their batch ID as ``number`` for idempotent writes: an already committed
        number indicates a replayed batch, which is skipped.
        """
        next_number = self.next_number()
        number = next_number if number is None else number
        if number < next_number:
            return
        if len(self.commits()) >= COMMITS_PER_SNAPSHOT:
            self.compact()
        self._write(rows, Commit(number, False, token or new_token()))

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._rows(self.commits()).drop(COMMIT_COLUMN)

    def compact(self) -> None:
        """Write the table as a single snapshot that supersedes all earlier commits."""
        commits = self.commits()
        if len(commits) > 1:
            self._write(self.read(), Commit(commits[-1].number, True, new_token()))

    def _rows(self, commits: Sequence[Commit]) -> DataFrame:
        schema = f"{self.schema}, {COMMIT_COLUMN} bigint"
        if not commits:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._data_path, commits))

    def _write(self, rows: DataFrame, commit: Commit) -> None:
        commit_df = rows.withColumn(COMMIT_COLUMN, lit(commit.number).cast("bigint"))
        commit_df.write.parquet(self._data_path(commit))
        commit_type = "snapshot" if commit.is_snapshot else "changes"
        self.folder.create_marker(
            f"{_MARKER_DIR}/{commit.number:010d}-{commit.token}.{commit_type}"
        )

    def _data_path(self, commit: Commit) -> str:
        return self.folder / f"data/{commit.token}"


class UpsertTable(Journal):
    """A merge-on-read table in which each commit replaces all earlier rows with the same keys.

    An upsert writes only the affected keys, and readers select the latest commit for each key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Return the rows from the latest commit for each key."""
        commits = self.commits()
        df = self._rows(commits)
        if len(commits) > 1:
            latest_first_window = Window.partitionBy(*self.keys).orderBy(
                desc(COMMIT_COLUMN)
            )
            df = df.withColumn("_age", rank().over(latest_first_window)).filter(
                "_age = 1"
            )
        return df.drop(COMMIT_COLUMN, "_age")
