"""Spark session setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelflake.sources.scratch import is_local

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the next stage then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Most jobs start with the same cleaning stage, so keep its generated code cached across jobs.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Default Arrow batches hold up to 64 MB of pages; Python needs several times that to parse them.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

# In local mode, the driver lists up to this many date partitions faster than a Spark job does.
LOCAL_LISTING_LIMIT = 2000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the ``spark-submit`` setting applies."""
    builder = SparkSession.builder.appName("shelflake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark):
        _apply_local_defaults(spark)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, changes: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _apply_local_defaults(spark: SparkSession) -> None:
    defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.sources.parallelPartitionDiscovery.threshold": LOCAL_LISTING_LIMIT,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
