"""Detect near-duplicate documents using SimHash and a segment-popcount embedding.

Each fingerprint is split into 32 two-bit segments and embedded as the vector of their popcounts.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two embeddings never
exceeds the Hamming distance between their fingerprints. A range join on the embeddings therefore
finds every close pair, and the candidates are then verified against the fingerprints.

A single grid over 32 dimensions would have hundreds of thousands of neighbouring cells to probe.
The join instead uses several grids, each over a subset of the dimensions, chosen so that points in
range share a cell in at least one grid. Fingerprints are deduplicated before the join.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nvl, shiftleft, shiftrightunsigned

from shelflake.llm.cells import CHUNK_SIZE, link_close_codes, pigeonhole_masks
from shelflake.llm.corpus import (
    deduplicate_documents,
    document_key,
    store,
    unpack_row,
    sanitize_text,
)
from shelflake.llm.text_arrays import blockwise_udf
from shelflake.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SEGMENTS = 32

_SEGMENT_LOW_BIT_MASK = 0x5555555555555555
_EQUAL_COUNT_PROBABILITY = 3 / 8
_COMPARISONS_PER_SHUFFLED_ROW = 100
_SHINGLES_PER_BATCH = 65535


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint zero and are
    linked as usual. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    component is null.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one unchanged row per group from ``find_near_duplicate_groups``.

    The row with the smallest id is retained, with ties broken by a hash of the text.
    """
    first_keys = _assign_groups(docs, shingle_words, max_distance).select(
        col("first").alias("key")
    )
    retained_keys = store(first_keys.distinct(), "kept_documents")
    return unpack_row(
        deduplicate_documents(docs).join(retained_keys, "key", "left_semi")
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lower-cased. Shingles are hashed with XXH64, and
    every occurrence counts. A text shorter than a shingle is treated as a single shingle, and a
    text with no words hashes to zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return blockwise_udf(hash_batch, "bigint")(sanitize_text(text))


def segment_counts(bits: Column) -> Column:
    """Embed a fingerprint by replacing each segment with its popcount in unary (00, 01, 11).

    With unary encoding, the Manhattan distance between two embeddings is their Hamming distance.
    """
    low = bits.bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    high = shiftrightunsigned(bits, 1).bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    blocks: int | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect ``fingerprint`` values within ``max_distance``.

    The input should be materialized. ``blocks`` and ``chunk_size`` configure the grids and tiles;
    they affect performance, never the result.
    """
    if not 0 <= max_distance <= SEGMENTS - 2:
        raise ValueError(f"max_distance must lie between 0 and {SEGMENTS - 2}")
    blocks = blocks or choose_block_count(distinct_fingerprints.count(), max_distance)
    return link_close_codes(
        distinct_fingerprints.select("fingerprint"),
        node="fingerprint",
        code=segment_counts(col("fingerprint")),
        masks=pigeonhole_masks(blocks, max_distance, bits_per_position=2),
        radius=max_distance,
        verify=partial(_within_distance, max_distance),
        chunk_size=chunk_size,
    )


def choose_block_count(n_points: int, max_distance: int) -> int:
    """Return the block count that minimizes the estimated shuffle and comparison cost.

    More blocks mean more grids to shuffle, but finer cells with fewer pairs to compare. Each grid
    has at least two blocks, so inputs of up to millions of points all use the same plan.
    """

    def cost_per_point(blocks: int) -> float:
        dimensions = SEGMENTS * (blocks - max_distance) / blocks
        comparisons = n_points * _EQUAL_COUNT_PROBABILITY**dimensions / 2
        return math.comb(blocks, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + comparisons
        )

    return min(range(max_distance + 2, SEGMENTS + 1), key=cost_per_point)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's smallest key as ``first``.

    Both sides of each join are materialized so adaptive query execution can split skewed groups.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    keyed_docs = store(
        docs.select(document_key().alias("key"), fingerprint_col), "fingerprints"
    )
    distinct_fingerprints = store(
        keyed_docs.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct"
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    labelled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = store(
        labelled.withColumn("component", nvl("component", "fingerprint")), "labels"
    )
    first_keys = store(
        labelled.groupBy("component").agg(F.min("first").alias("first")), "firsts"
    )
    return keyed_docs.join(
        labelled.drop("first").join(first_keys, "component"), "fingerprint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _within_distance(
    max_distance: int, rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    return np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
