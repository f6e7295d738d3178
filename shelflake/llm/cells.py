"""Link 64-bit codes within a small Hamming distance, comparing only those that share a grid cell.

A grid is a bit mask, and a code's cell is its value under the mask. If the positions of a code are
split into ``n`` blocks, two codes that differ in ``d`` positions match on at least ``n - d`` blocks.
They therefore collide in one of the grids made of that many blocks, so no close pair is missed.

Pairs are never shuffled: each task returns a spanning forest of the links it found. A dense cell is
salted into chunks of bounded size that go to different tasks. This first pass connects nearly all
of a large cluster of near-duplicates. A second pass compares only the points outside the cell's
largest component with the rest of the cell, one pair of chunks per tile, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelflake.llm.corpus import store
from shelflake.operators.components import connected_components, find_component_roots
from shelflake.operators.lookup import Lookup, attach, get_shuffle_partitions

CHUNK_SIZE = 1000

# Cell sizes only affect tiling, so they are estimated by sampling this many points per chunk.
_COUNTED_PER_CHUNK = 25
_CELL_KEYS = ["_mask", "_cell"]

Verifier = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def pigeonhole_masks(
    num_blocks: int, max_distance: int, bits_per_position: int = 1
) -> list[int]:
    """Build masks so that codes differing in at most ``max_distance`` positions share a cell."""
    bit_to_block = np.arange(64) // bits_per_position % num_blocks
    return [
        int(
            np.packbits(np.isin(bit_to_block, selected_blocks), bitorder="little").view(
                "<i8"
            )[0]
        )
        for selected_blocks in combinations(
            range(num_blocks), num_blocks - max_distance
        )
    ]


def link_close_codes(
    points_df: DataFrame,
    node: str,
    code: Column,
    masks: Sequence[int] | Column,
    radius: int,
    verify: Verifier | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` between the 64-bit ``node`` ids that span each connected component.

    Two points are linked if they share a cell, their codes are within Hamming distance ``radius``,
    and ``verify(batch, left, right)`` is true for them. ``verify`` receives a batch with the
    columns of ``points_df`` and two arrays of row indices. ``points_df`` is read more than once,
    so materialize it first. ``masks`` may be a column of per-point masks.
    """

    def assign_cells(df: DataFrame) -> DataFrame:
        masks_col = masks if isinstance(masks, Column) else lit(list(masks))
        exploded_mask = explode(masks_col.cast("array<bigint>"))
        return df.withColumn("_mask", exploded_mask).withColumn(
            "_cell", code.bitwiseAND(col("_mask"))
        )

    def find_edges(cells_df: DataFrame, tile: Column, id_col: str) -> DataFrame:
        tiled_df = cells_df.select(
            *dict.fromkeys([*points_df.columns, id_col]), "_mask", tile.alias("_tile")
        )
        return _link_in_tiles(tiled_df, id_col, code, radius, verify)

    sample_stride = max(1, chunk_size // _COUNTED_PER_CHUNK)
    sample_by_cell = assign_cells(
        points_df.filter(pmod(xxhash64(node), sample_stride) == 0)
    ).groupBy(_CELL_KEYS)
    num_chunks = ceil(count("*") * sample_stride / chunk_size).alias("_chunks")
    dense_cells = Lookup(
        sample_by_cell.agg(num_chunks).filter("_chunks > 2"), _CELL_KEYS
    )
    salt = xxhash64("_mask", node)
    edges_df = find_edges(
        dense_cells.attach(assign_cells(points_df), node, "left"),
        pmod(salt, "_chunks"),
        node,
    )
    if dense_cells.is_empty():
        return edges_df

    edges_df = store(edges_df, "links")
    labelled_df = points_df.join(
        connected_components(edges_df).toDF(node, "_component"), node, "left"
    )
    labelled_df = labelled_df.withColumn("_component", coalesce("_component", node))
    dense_points_df = store(
        dense_cells.attach(assign_cells(labelled_df), node, "left_semi"),
        "crowded_cells",
    )
    tiled_df = _assign_pending_tiles(dense_points_df, node, salt, chunk_size)
    return edges_df.union(find_edges(tiled_df, col("_tile"), "_component"))


def _assign_pending_tiles(
    dense_points_df: DataFrame, node: str, salt: Column, chunk_size: int
) -> DataFrame:
    """Replicate points to one ``_tile`` per chunk pair, skipping pairs in the largest component."""
    component_sizes_df = dense_points_df.groupBy(*_CELL_KEYS, "_component").count()
    chunk_counts_df = component_sizes_df.groupBy(_CELL_KEYS).agg(
        max_by("_component", "count").alias("_largest"),
        ceil(F.max("count") / chunk_size).alias("_inside"),
        ceil((F.sum("count") - F.max("count")) / chunk_size).alias("_outside"),
    )
    joined_df = attach(
        dense_points_df,
        chunk_counts_df.filter("_outside > 0"),
        _CELL_KEYS,
        spread_by=node,
    )

    # The chunks outside the largest component are numbered first.
    num_inside = col("_inside")
    num_outside = col("_outside")
    in_largest = col("_component") == col("_largest")
    chunk_id = when(in_largest, num_outside + pmod(salt, num_inside)).otherwise(
        pmod(salt, num_outside)
    )
    num_replicas = when(in_largest, num_outside).otherwise(num_outside + num_inside)
    replicated_df = joined_df.withColumn(
        "_other", explode(sequence(lit(0), num_replicas - 1))
    )
    tile = least(chunk_id, "_other") * (num_outside + num_inside) + greatest(
        chunk_id, "_other"
    )
    return replicated_df.withColumn("_tile", tile)


def _link_in_tiles(
    points_df: DataFrame, node: str, code: Column, radius: int, verify: Verifier | None
) -> DataFrame:
    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            nodes = batch[node].to_numpy()
            roots = nodes[_find_tile_components(batch, nodes, radius, verify)]
            yield pa.record_batch({"a": roots, "b": nodes}).filter(roots != nodes)

    tile_key = xxhash64("_mask", code.bitwiseAND(col("_mask")), "_tile")
    return (
        points_df.repartition(get_shuffle_partitions(points_df.sparkSession), tile_key)
        .sortWithinPartitions(tile_key)
        .withColumns({"_tile": tile_key, "_code": code})
        .drop("_mask")
        .mapInArrow(build_spanning_forests, "a bigint, b bigint")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["_tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _find_tile_components(
    batch: pa.RecordBatch, nodes: np.ndarray, radius: int, verify: Verifier | None
) -> np.ndarray:
    """Return each row's component root: the index of the first connected row in its tile.

    Each iteration compares rows ``offset`` positions apart. Pairs that are already connected skip
    verification, and a tile stops being scanned once it forms a single component.
    """
    tiles = batch["_tile"].to_numpy()
    codes = batch["_code"].to_numpy().view(np.uint64)
    _, starts, sizes = np.unique(tiles, return_index=True, return_counts=True)
    tile_end = np.repeat(starts + sizes, sizes)
    roots = active = np.arange(len(batch))
    for offset in range(1, sizes.max()):
        active = active[active + offset < tile_end[active]]
        if not len(active):
            break
        left = active[
            np.bitwise_count(codes[active] ^ codes[active + offset]) <= radius
        ]
        left = left[
            (roots[left] != roots[left + offset])
            & (nodes[left] != nodes[left + offset])
        ]
        if verify and len(left):
            left = left[verify(batch, left, left + offset)]
        if len(left):
            roots = find_component_roots(
                roots[np.stack([left, left + offset])], len(batch)
            )[roots]
            is_disconnected = np.maximum.reduceat(roots, starts) != starts
            active = active[np.repeat(is_disconnected, sizes)[active]]
    return roots
