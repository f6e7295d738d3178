"""Prefilter codes to the few with a near neighbor in some grid cell, and find the grids to search.

Each code produces one entry per grid. Entries are small and numerous, so they are shuffled as
arrays, one per batch and bucket of cells, instead of one row each. Dense cells are not compared
here: all their codes become candidates, and ``link_close_codes`` spreads that work across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list

from shelflake.llm.cells import CHUNK_SIZE
from shelflake.llm.text_arrays import Batches, make_list_array, map_batches, mix64

BUCKET_SIZE = 100_000

# A cell with at least this many entries in a batch is dense; only one of them goes to its bucket.
_DENSE_CELL_BATCH_THRESHOLD = 8
_ENTRY_COLUMNS = ("node", "code", "grid", "crowded")
_PACK_SCHEMA = "bucket bigint, node array<bigint>, code array<bigint>, grid array<int>, crowded array<boolean>"


def find_candidate_grids(
    points_df: DataFrame,
    node: str,
    code: Column,
    masks: Sequence[int],
    radius: int,
    chunk_size: int = CHUNK_SIZE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the ids in ``node`` that may have a near neighbor, each with its candidate ``masks``.

    Any two points that share a cell and are within Hamming distance ``radius`` both get the first
    mask under which they collide. ``points_df`` is read twice, so materialize it first.
    """
    mask_array = np.array(masks, np.int64)
    num_buckets = points_df.count() * len(masks) // bucket_size + 1

    def pack_batches(batches: Batches) -> Batches:
        return (_pack_by_bucket(batch, mask_array, num_buckets) for batch in batches)

    def screen_bucket(packed_entries: pa.Table) -> pa.Table:
        return _screen_candidates(packed_entries, mask_array, radius, chunk_size)

    packed_df = map_batches(points_df.select(node, code), pack_batches, _PACK_SCHEMA)
    candidates_df = packed_df.groupBy("bucket").applyInArrow(
        screen_bucket, "node bigint, mask bigint"
    )
    return candidates_df.groupBy(col("node").alias(node)).agg(
        collect_list("mask").alias("masks")
    )


def _pack_by_bucket(
    batch: pa.RecordBatch, masks: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    nodes, codes = (column.to_numpy() for column in batch.columns)
    cell_hashes = _hash_cells(codes[:, None], masks).ravel()
    order, starts, sizes = _group_by_cell(cell_hashes)
    row_indices, grid_indices = np.divmod(order, len(masks))
    is_dense = np.repeat(sizes >= _DENSE_CELL_BATCH_THRESHOLD, sizes)

    # A dense cell's entries are candidates in any bucket, so all but the first use a per-batch hash.
    bucket_hashes = np.where(
        is_dense, mix64(nodes[:1].view(np.uint64)), cell_hashes[order]
    )
    bucket_hashes[starts] = cell_hashes[order[starts]]
    buckets = ((bucket_hashes >> 32) * num_buckets >> 32).view(np.int64)
    offsets = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    entries = (
        nodes[row_indices],
        codes[row_indices],
        grid_indices.astype(np.int32),
        is_dense,
    )
    packed = [make_list_array(offsets, values) for values in entries]
    return pa.record_batch(
        [buckets[offsets[:-1]], *packed], ["bucket", *_ENTRY_COLUMNS]
    )


def _screen_candidates(
    packed_entries: pa.Table, masks: np.ndarray, radius: int, chunk_size: int
) -> pa.Table:
    """Return candidate ``(node, mask)`` rows, comparing a cell's entries at increasing offsets."""
    entries = [
        pc.list_flatten(packed_entries[name]).to_numpy() for name in _ENTRY_COLUMNS
    ]
    _, codes, grid_indices, _ = entries
    order, starts, sizes = _group_by_cell(_hash_cells(codes, masks[grid_indices]))
    nodes, codes, grid_indices, is_dense = (values[order] for values in entries)
    is_candidate = np.repeat(
        np.logical_or.reduceat(is_dense, starts) | (sizes > chunk_size), sizes
    )
    cell_end = np.repeat(starts + sizes, sizes)
    active = np.flatnonzero(~is_candidate)
    offset = 1
    while len(active := active[active + offset < cell_end[active]]):
        diff_bits = codes[active] ^ codes[active + offset]
        within_radius = np.bitwise_count(diff_bits.view(np.uint64)) <= radius
        first_shared_grid = ((diff_bits[within_radius, None] & masks) == 0).argmax(
            axis=1
        )
        left = active[within_radius][
            first_shared_grid == grid_indices[active[within_radius]]
        ]
        is_candidate[left] = is_candidate[left + offset] = True
        offset += 1
    return pa.table(
        {"node": nodes[is_candidate], "mask": masks[grid_indices[is_candidate]]}
    )


def _hash_cells(codes: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Hash each code's grid and cell. Hash collisions only add false positives."""
    return mix64((codes & masks).view(np.uint64) ^ mix64(masks.view(np.uint64)))


def _group_by_cell(
    cell_hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort entries by cell, and each cell's start offset and size."""
    order = np.argsort(cell_hashes)
    starts = np.flatnonzero(np.append(True, np.diff(cell_hashes[order]) != 0))
    return order, starts, np.diff(starts, append=len(cell_hashes))
