"""Replay archived tables in their original arrival order, for backfills and job testing.

The jobs monitor input directories. These helpers write a table's rows to such a directory,
unchanged and in chronological order, one time slice at a time.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelflake.functions.dates import timestamp_ntz_literal
from shelflake.functions.text import is_full_match
from shelflake.operators.lookup import get_shuffle_partitions
from shelflake.sources.files import Folder, resolve_arrow_location
from shelflake.sources.landing import LANDING_DIR_NAME
from shelflake.sources.scratch import create_scratch_folder

# Named queries that replay historical data stop and restart their job at this event time.
RESTART_AT = datetime(2025, 12, 6, 12)

FILES_PER_BATCH = 1000

_LANDING_PATH_PATTERN = rf"{LANDING_DIR_NAME}(?:/(?!\.\.?(?:/|\z))[^/]++)++"


def deliveries(
    df: DataFrame, timestamp_col: str, cuts: Sequence[datetime] = (RESTART_AT,)
) -> list[DataFrame]:
    """Split rows into consecutive time slices at ``cuts``, keeping equal timestamps together."""
    slices = []
    for cutoff in cuts:
        is_before_cutoff = col(timestamp_col) < timestamp_ntz_literal(cutoff)
        slices.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff)
    return [*slices, df]


def replay_arrivals(
    df: DataFrame,
    timestamp_col: str,
    cuts: Sequence[datetime] = (RESTART_AT,),
    files_per_batch: int = FILES_PER_BATCH,
) -> Iterator[DataFrame]:
    """Append time slices to an input directory, yielding a stream over it after each write.

    Files are range-partitioned by timestamp and read in order. Regardless of batch size,
    micro-batches are therefore chronological and rows with equal timestamps stay together.
    """
    spark = df.sparkSession
    input_dir = Folder(spark, create_scratch_folder(spark, "inbox"))
    mtimes_ms = count(int(time.time()) * 1000, step=1000)
    for slice_df in deliveries(df, timestamp_col, cuts):
        existing_files = set(input_dir.names())
        partitioned_df = slice_df.repartitionByRange(
            get_shuffle_partitions(spark), timestamp_col
        )
        partitioned_df.write.mode("append").parquet(input_dir.path)
        for name in sorted(set(input_dir.names()) - existing_files):
            input_dir.set_time(name, next(mtimes_ms))
        reader = spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        yield reader.parquet(input_dir.path)


def unpack_landing_files(files_df: DataFrame, root: str) -> str:
    """Extract archived landing files under ``root`` and return the landing directory path."""
    folder = Folder(files_df.sparkSession, root)
    folder.create(LANDING_DIR_NAME)
    location = folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _write_files(location, batch)
            yield batch.select(["file_path"])

    landing_df = files_df.filter(is_full_match(col("file_path"), _LANDING_PATH_PATTERN))
    written_df = landing_df.select("file_path", "file_text").mapInArrow(
        write_partition, "file_path string"
    )
    written_df.write.format("noop").mode("append").save()
    return folder / LANDING_DIR_NAME


def _write_files(location: str, batch: pa.RecordBatch) -> None:
    """Write each file atomically, skipping existing non-empty files so retries are idempotent."""
    fs, root = resolve_arrow_location(location)
    for path, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
        target_path = f"{root}/{path}"
        target_info = fs.get_file_info(target_path)
        if target_info.is_file and (target_info.size or not text.as_buffer().size):
            continue
        parent_dir = posixpath.dirname(target_path)
        fs.create_dir(parent_dir)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(text.as_buffer())
        fs.move(temp_path, target_path)
