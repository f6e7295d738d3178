"""Line normalization, SimHash fingerprints and word-level edit similarity.

Each word votes for or against each of 64 bits, and the sign of the sum sets the bit. Lines have so
few words that, with equal-magnitude votes, one edit would flip many bits. Magnitudes are therefore
drawn from a heavy-tailed distribution, as in sign stable random projections (Li, Samorodnitsky and
Hopcroft, 2013). Each bit is then dominated by a few words, and an edit flips little more than a
proportional share of the bits.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelflake.llm.text_arrays import (
    TokenizedTexts,
    tokenize_texts,
    hash_bytes,
    make_list_array,
    lengths_to_offsets,
    mix64,
    make_struct_array,
)

SKETCH_TYPE = "struct<digest: binary, n_words: bigint, fingerprint: bigint>"

# A vote's magnitude is (weight / u) ** TAIL, for u uniform over STEPS values up to 1. A word's
# weight is its byte length, capped at MAX_WEIGHT, because short words are common and uninformative.
TAIL = 4
STEPS = 128
MAX_WEIGHT = 8

_VOTE_TABLE_SIZE = 4096
_WORDS_PER_BATCH = 512
# A vote is at most 2 ** 40, so the sum over a run of this many words is exact as a double.
_RUN_WORDS = 64


def normal_forms(lines: pa.Array) -> pa.Array:
    """Normalize each line to lower-case, single-spaced words without punctuation, as UTF-8."""
    return _join_words(tokenize_texts(lines, beyond_ascii=True))


def compute_sketches(lines: pa.Array) -> pa.Array:
    """Compute the 128-bit digest, word count and SimHash of each normalized line."""
    words = tokenize_texts(lines, beyond_ascii=True)
    digests = [xxhash.xxh3_128_digest(line) for line in _join_words(words).to_pylist()]
    return make_struct_array(
        digest=pa.array(digests, pa.binary()),
        n_words=np.diff(words.first),
        fingerprint=_compute_simhashes(words),
    )


@cache
def ballots() -> np.ndarray:
    """Return a deterministic lookup table with 16 votes per row, including each row's negation.

    Each 16-bit quarter of a word's hash selects one row.
    """
    samples = mix64(np.arange(1, _VOTE_TABLE_SIZE * 8 + 1, dtype=np.uint64)).view(
        np.int64
    )
    votes = np.sign(samples) * (STEPS**TAIL // (samples % STEPS + 1) ** TAIL)
    return np.concatenate([votes, -votes]).reshape(_VOTE_TABLE_SIZE, 16)


def max_allowed_edits(n_words: int, min_similarity: float) -> int:
    """Return the maximum edit distance between similar lines when the longer has ``n_words``."""
    return math.floor(round(n_words * (1 - min_similarity), 9))


def are_similar(
    left: Sequence[bytes], right: Sequence[bytes], min_similarity: float
) -> bool:
    """Return whether 1 - edit distance / max length, in words, is at least ``min_similarity``."""
    max_length = max(len(left), len(right))
    max_edits = max_allowed_edits(max_length, min_similarity)
    length_diff = abs(len(left) - len(right))
    if length_diff > max_edits:
        return False
    if length_diff + sum(map(operator.ne, left, right)) <= max_edits:
        return True
    n_shared = (Counter(left) & Counter(right)).total()
    return max_length - n_shared <= max_edits and _within_edit_distance(
        left, right, max_edits
    )


def _within_edit_distance(
    left: Sequence[bytes], right: Sequence[bytes], max_edits: int
) -> bool:
    """Return whether the edit distance is at most ``max_edits``, using Ukkonen's algorithm.

    Tracks the furthest row reached on each diagonal of the edit matrix after 0, 1, 2 ... edits.
    """
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        get_prev, furthest = furthest.get, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            end = min(len(left), len(right) - diagonal)
            substituted_or_deleted = (
                max(get_prev(diagonal, -2), get_prev(diagonal + 1, -2)) + 1
            )
            row = min(max(substituted_or_deleted, get_prev(diagonal - 1, -2)), end)
            while row < end and left[row] == right[row + diagonal]:
                row += 1
            furthest[diagonal] = row
        if furthest.get(len(right) - len(left)) == len(left):
            return True
    return False


def _join_words(words: TokenizedTexts) -> pa.Array:
    return pc.binary_join(
        make_list_array(words.first, words.values.cast(pa.binary())), b" "
    )


def _compute_simhashes(words: TokenizedTexts) -> np.ndarray:
    """Compute each line's SimHash. Integer votes keep its sums independent of adjacent lines."""
    hashes = hash_bytes(words.values)
    vote_table = ballots().astype(float)
    weight_by_length = (np.arange(MAX_WEIGHT + 1) ** TAIL).astype(float)
    weights = weight_by_length.take(words.byte_ends - words.byte_starts, mode="clip")

    line_idx, starts, sizes = _split_into_runs(words.first)
    run_sums = np.empty((len(line_idx), 64), np.int64)
    buffer = np.empty((4 * _WORDS_PER_BATCH, 16))
    # Compute the weighted sums of equal-length runs with a batched matrix multiplication.
    for size in np.unique(sizes):
        run_idx = np.flatnonzero(sizes == size)
        word_idx = starts[run_idx, None] + np.arange(size)
        vote_idx = hashes[word_idx].view(np.uint16) & (_VOTE_TABLE_SIZE - 1)
        run_weights = weights[word_idx][:, None]
        for offset in range(0, len(run_idx), batch_size := _WORDS_PER_BATCH // size):
            batch = slice(offset, offset + batch_size)
            batch_vote_idx = vote_idx[batch].ravel()
            votes = vote_table.take(
                batch_vote_idx, axis=0, out=buffer[: len(batch_vote_idx)], mode="clip"
            )
            run_sums[run_idx[batch]] = (
                run_weights[batch] @ votes.reshape(-1, size, 64)
            )[:, 0]
    line_sums = np.zeros((len(words.first) - 1, 64), np.int64)
    is_first = starts == words.first[line_idx]
    line_sums[line_idx[is_first]] = run_sums[is_first]
    np.add.at(line_sums, line_idx[~is_first], run_sums[~is_first])
    return np.packbits(line_sums > 0, bitorder="little").view(np.int64)


def _split_into_runs(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split lines into runs of at most ``_RUN_WORDS`` words.

    Returns the line index, starting word offset and length of each run.
    """
    n_runs = -(-np.diff(offsets) // _RUN_WORDS)
    line_idx = np.repeat(np.arange(len(n_runs)), n_runs)
    starts = offsets[line_idx] + _RUN_WORDS * (
        np.arange(len(line_idx)) - lengths_to_offsets(n_runs)[line_idx]
    )
    return line_idx, starts, np.minimum(offsets[line_idx + 1] - starts, _RUN_WORDS)
