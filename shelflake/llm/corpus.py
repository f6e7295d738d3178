"""Shared helpers for corpus operators: text sanitization, document keys and intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from shelflake.operators.lookup import get_shuffle_partitions
from shelflake.operators.ranking import top_k
from shelflake.session import session_settings
from shelflake.sources.files import Folder
from shelflake.sources.scratch import create_scratch_folder, write_scratch_table

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def sanitize_text(text: Column | str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def document_key() -> Column:
    """Build a document key that handles duplicate or null ids and sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )


def deduplicate_documents(docs_df: DataFrame) -> DataFrame:
    """Return one row per document ``key``, with its columns nested in ``row`` to avoid collisions.

    Among rows with the same id and text, keep the one whose other columns sort first as a string.
    """
    keyed_df = docs_df.select(document_key().alias("key"), struct("*").alias("row"))
    # Match the nullable fields of stored keys, or a join with them would add a cast and a shuffle.
    keyed_df = keyed_df.withColumn(
        "key", col("key").cast(keyed_df.schema["key"].dataType.simpleString())
    )
    tiebreaker = col("row").dropFields("text").cast("string")
    return top_k(keyed_df, ["key"], [tiebreaker], 1).drop("place")


def unpack_row(df: DataFrame, **overrides: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing those named in ``overrides``."""
    row = col("row")
    for name, value in overrides.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files.

    Arrow batches are kept small during the write, because documents are far wider than most rows.
    """
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return write_scratch_table(df, label)


def materialize_if_absent(
    spark: SparkSession, output_dir: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the persistent table ``<output_dir>/<name>``, computing it first if it does not exist.

    The table is staged and then committed by rename, so the file system must support atomic
    directory renames. Partial output from an interrupted run remains under ``_staging``.
    """
    folder = Folder(spark, output_dir)
    if not folder.exists(name):
        staging_path = f"_staging/{name}_{uuid.uuid4().hex}"
        df = compute()
        with session_settings(spark, _MATERIALIZE_CONF):
            df.write.parquet(folder / staging_path)
        folder.move(staging_path, name)
    return spark.read.parquet(folder / name)


def materialize_bucketed(df: DataFrame, join_key: str, label: str) -> DataFrame:
    """Write a few large rows to shared storage, bucketed by ``join_key`` to avoid a join shuffle."""
    spark = df.sparkSession
    table_name = f"{label}_{uuid.uuid4().hex}"
    (
        df.write.bucketBy(get_shuffle_partitions(spark), join_key)
        .option("parquet.page.size.row.check.min", 1)
        .saveAsTable(
            table_name, "parquet", path=f"{create_scratch_folder(spark, label)}/table"
        )
    )
    bucketed_df = spark.table(table_name)
    # Bucketing metadata requires a catalog entry. It is safe to drop now: the plan has captured the
    # bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
