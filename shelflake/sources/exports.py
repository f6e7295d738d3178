"""CSV exports in the crawler's dialect: UTF-8, header row, doubled quotes, no trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelflake.sources.files import one_listing_task_per_core

# By default, Spark escapes quotes with a backslash, trims whitespace on write and ends records at
# any line break; each of these corrupts product titles.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer for ``df`` that fails if the output path already exists."""
    return df.write.format("csv").options(**CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    infer_types: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files that share the same header. Empty strings are read as null.

    A header that does not match ``schema`` raises an error rather than silently misaligning
    columns. Without a schema, types are inferred in an extra pass unless ``infer_types`` is false.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine="true", enforceSchema="false", **options
    )
    reader = (
        reader.schema(schema) if schema else reader.option("inferSchema", infer_types)
    )
    with one_listing_task_per_core(spark):
        return reader.csv(path)
