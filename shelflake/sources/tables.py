"""Read input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelflake.sources.files import Folder

# Spark's minimum file split size, unless overridden in the session config.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of whole pages or files, with at least one partition per core.

    The text compresses so well that a single input split can take minutes to parse. Tables that
    already have enough splits are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    is_small = (
        Folder(spark, data_dir).size(f"{name}.parquet") < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # Streaming sources require a directory or glob; the braces turn a single file path into a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_row_df = spark.range(1).select(
        lit(None).cast(f"struct<{schema}>").alias("row")
    )
    return null_row_df.select("row.*").limit(0)
