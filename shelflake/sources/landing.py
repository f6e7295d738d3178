"""List, validate and parse files in the landing directory, which has one CSV file per crawl run.

Files are represented as rows of ``file_path`` and ``file_text``, whether they come from the
filesystem or an archive table. Paths consist of the directory name and the file name, such as
``data/20250106_181500.csv``, so they stay valid if the directory is moved.

Directories are listed and read through Arrow, because Spark's file sources skip empty files and
names that start with ``_`` or ``.``, and fail on names that contain a colon.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lit,
    make_valid_utf8,
    posexplode,
    sort_array,
    when,
)

from shelflake.functions import csv_text
from shelflake.functions.text import is_full_match
from shelflake.operators.columns import with_columns_evaluated_once
from shelflake.operators.lookup import get_shuffle_partitions
from shelflake.schemas import RAW_HEADERS
from shelflake.sources.files import Folder, resolve_arrow_location

LANDING_DIR_NAME = "data"
CHUNK_BYTES = 4 << 20

FILE_SCHEMA = "file_path string, size bigint, modified_at timestamp"

_HEADER_BYTES = 1024


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the directory's top-level CSV files as ``FILE_SCHEMA`` rows, without opening them."""
    fs, root = resolve_arrow_location(Folder(spark, landing_dir).path)
    entries = fs.get_file_info(FileSelector(root))
    files = [
        entry for entry in entries if entry.is_file and entry.base_name.endswith(".csv")
    ]
    listing = {
        "file_path": [f"{posixpath.basename(root)}/{file.base_name}" for file in files],
        "size": [file.size for file in files],
        "modified_at": pa.array(
            [file.mtime for file in files], pa.timestamp("us", "UTC")
        ),
    }
    return spark.createDataFrame(pa.table(listing), FILE_SCHEMA)


def check_headers(files_df: DataFrame, landing_dir: str) -> DataFrame:
    """Add each listed file's ``header_status`` as ``status``, reading only its first chunk."""
    headers_df = with_header(
        _read_file_chunks(files_df, landing_dir, _HEADER_BYTES, most_pieces=1)
    )
    return headers_df.select(*files_df.columns, header_status().alias("status"))


def read_files(
    files_df: DataFrame, landing_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``file_path`` and ``file_text`` for a batch or streaming file listing.

    Large files are split into chunks, one per row, each with the header and complete records. A
    single task reads each file, since quoted line breaks can only be detected by scanning from the
    start. The chunks are then repartitioned for parallel parsing.
    """
    chunks_df = _read_file_chunks(
        files_df.select("file_path"), landing_dir, chunk_bytes
    )
    num_partitions = get_shuffle_partitions(files_df.sparkSession)
    return chunks_df.repartition(num_partitions, "file_path", "piece_no").drop(
        "piece_no"
    )


def is_landing_csv(file_path: Column) -> Column:
    """Check whether the path is a CSV file at the top level of the landing directory."""
    return is_full_match(file_path, rf"{LANDING_DIR_NAME}/[^/]*\.csv")


def with_header(files_df: DataFrame) -> DataFrame:
    """Add a ``header`` column with the fields of each file's first record, or null if absent."""
    return with_columns_evaluated_once(
        files_df, header=csv_text.header(col("file_text"))
    )


def header_status() -> Column:
    """Classify ``header`` as ``ok`` (the raw headers in any order), ``empty`` or ``bad_header``."""
    is_valid = sort_array("header") == lit(sorted(RAW_HEADERS.values()))
    return (
        when(col("header").isNull(), "empty")
        .when(is_valid, "ok")
        .otherwise("bad_header")
    )


def parse_raw_records(files_df: DataFrame) -> DataFrame:
    """Parse files with a valid header into ``file_path``, ``field_count`` and the raw columns.

    ``files_df`` must come from ``with_header``. Columns are mapped by header name. Empty and
    missing fields become null; extra fields are ignored.
    """
    valid_df = files_df.filter(header_status() == "ok")
    positions = array(
        *(array_position("header", name) for name in RAW_HEADERS.values())
    )
    records_df = (
        valid_df.select(
            "file_path", "file_text", positions.cast("array<int>").alias("positions")
        )
        .select(
            "file_path", "positions", posexplode(csv_text.records(col("file_text")))
        )
        .filter("pos > 0")
    )
    fields_df = with_columns_evaluated_once(
        records_df, fields=csv_text.fields(col("col"))
    )
    column_exprs = [
        f"nullif(try_element_at(fields, positions[{index}]), '') AS {name}"
        for index, name in enumerate(RAW_HEADERS)
    ]
    return fields_df.selectExpr(
        "file_path", "size(fields) AS field_count", *column_exprs
    )


def _read_file_chunks(
    files_df: DataFrame,
    landing_dir: str,
    chunk_bytes: int,
    most_pieces: int | None = None,
) -> DataFrame:
    location = Folder(files_df.sparkSession, landing_dir).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_location(location)
        for batch in batches:
            for row_index, file_path in enumerate(batch["file_path"].to_pylist()):
                with fs.open_input_stream(
                    f"{root}/{posixpath.basename(file_path)}"
                ) as file:
                    chunks = islice(
                        csv_text.iter_csv_chunks(file.read, chunk_bytes), most_pieces
                    )
                    for chunk_no, chunk in enumerate(chunks):
                        chunk_row = batch.slice(row_index, 1).append_column(
                            "piece_no", [chunk_no]
                        )
                        yield chunk_row.append_column("file_text", [chunk])

    repartitioned_df = files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "file_path"
    )
    chunks_df = repartitioned_df.mapInArrow(
        read_partition, f"{files_df.schema.toDDL()}, piece_no bigint, file_text binary"
    )
    return chunks_df.withColumn(
        "file_text", make_valid_utf8(col("file_text").cast("string"))
    )
