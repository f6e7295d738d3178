"""Working storage that outlives an executor: the shared folder in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelflake.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, for plans that read it repeatedly."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_scratch_root(df.sparkSession))
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared temporary directory that lasts until the application exits."""
    return Folder(spark, _get_scratch_root(spark)).create_temporary(
        f"{prefix}_{uuid.uuid4().hex}"
    )


def write_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as Parquet to a new scratch directory and read it back."""
    path = f"{create_scratch_folder(df.sparkSession, prefix)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_local(spark: SparkSession) -> bool:
    """Check whether Spark is running in local mode, where all tasks share the driver's disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    local_temp_dir = Folder(spark, f"file:{tempfile.gettempdir()}")
    sc.setCheckpointDir(
        local_temp_dir.create_temporary(f"shelflake-{uuid.uuid4().hex}")
    )
    return sc.getCheckpointDir()
