"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with an end id after each document. Files are split
into blocks, and each task reads only its block's bytes and finds the end ids with one vectorized
comparison. A prefix scan over per-block summaries then computes the number of preceding documents
and the start offset of each block's first document, so a document may span any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from shelflake.llm.corpus import store
from shelflake.llm.text_arrays import make_list_array
from shelflake.operators.lookup import get_shuffle_partitions
from shelflake.operators.running import PRECEDING_ROWS_FRAME
from shelflake.sources.files import resolve_arrow_location

ID_TYPE = "<u2"
BLOCK_TOKENS = 4 << 20


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` (a URI) and byte ``length`` of matching files without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    return files.select(col("_metadata.file_path").alias("path"), "length")


def count_tokens(
    files: DataFrame,
    end_id: int,
    id_type: str = ID_TYPE,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document: ``path``, ``doc_no``, ``start``, ``n_tokens`` and ``ended``.

    ``files`` has the schema returned by ``list_token_files`` and must refer to a file system that
    Arrow supports. ``id_type`` is a NumPy dtype.

    ``doc_no`` is zero-based. ``start`` and ``n_tokens`` are measured in tokens. ``n_tokens``
    excludes the end id, so two consecutive end ids delimit an empty document. Tokens after a file's
    last end id form a document with ``ended`` set to false, and a trailing partial id is ignored.
    Empty files and rows with a null path or length are skipped, files are deduplicated by path, and
    other columns are ignored.
    """
    bytes_per_token = np.dtype(id_type).itemsize
    file_sizes = (
        files.select("path", "length")
        .dropna()
        .groupBy("path")
        .agg(expr(f"max(length) div {bytes_per_token}").alias("size"))
        .filter("size > 0")
    )
    block_starts = sequence(lit(0), col("size") - 1, lit(block_tokens))
    scanned_blocks = (
        file_sizes.withColumn("first", explode(block_starts))
        .repartition(get_shuffle_partitions(files.sparkSession), "path", "first")
        .mapInArrow(
            partial(_find_document_ends, end_id, np.dtype(id_type), block_tokens),
            "path string, size bigint, first bigint, ends array<bigint>",
        )
    )
    return _build_document_spans(store(scanned_blocks, "document_ends"))


def _find_document_ends(
    end_id: int, id_type: np.dtype, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each block's document end offsets as ``ends``. EOF ends an unterminated document."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            start = block["first"]
            stop = min(start + block_tokens, block["size"])
            filesystem, path = resolve_arrow_location(unquote(block["path"]))
            with filesystem.open_input_file(path) as file:
                data = file.read_at(
                    (stop - start) * id_type.itemsize, start * id_type.itemsize
                )
            ids = np.frombuffer(data, id_type, count=stop - start)
            ends = np.flatnonzero(ids == end_id) + start
            if stop == block["size"] and ids[-1] != end_id:
                ends = np.append(ends, stop)
            ends_column = make_list_array(np.array([0, len(ends)]), ends)
            yield batch.slice(row_index, 1).append_column("ends", ends_column)


def _build_document_spans(blocks: DataFrame) -> DataFrame:
    preceding_blocks = (
        Window.partitionBy("path").orderBy("first").rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    summaries = blocks.select(
        "path",
        "first",
        size("ends").alias("n_ends"),
        array_max("ends").alias("last_end"),
    )
    offsets = summaries.select(
        "path",
        "first",
        coalesce(F.sum("n_ends").over(preceding_blocks), lit(0)).alias("docs_before"),
        coalesce(F.max("last_end").over(preceding_blocks), lit(-1)).alias("end_before"),
    )
    documents = transform(
        "ends",
        lambda end, index: struct(
            (col("docs_before") + index).alias("doc_no"),
            (coalesce(get("ends", index - 1), "end_before") + 1).alias("start"),
            end.alias("stop"),
        ),
    )
    spans = blocks.join(offsets, ["path", "first"]).select(
        "path", "size", inline(documents)
    )
    return spans.selectExpr(
        "path", "doc_no", "start", "stop - start AS n_tokens", "stop < size AS ended"
    )
