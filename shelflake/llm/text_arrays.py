"""Work on a task's texts as arrays of bytes, a bounded block at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]

BLOCK_SIZE = 2 << 20

# Maps A-Z to a-z, and every other ASCII byte that is no letter or digit to zero.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 0 for b in range(256)).lower()


def blocks(values: pa.Array, size: int = BLOCK_SIZE) -> Iterator[slice]:
    """Cut texts or lists into runs that exceed ``size`` elements by less than their last value."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    block = lengths_to_offsets(measure(values).fill_null(0).to_numpy())[:-1] // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(edges))


def blockwise_udf(
    compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that calls ``compute`` on ``blocks`` of its first argument."""

    def over_blocks(*columns: pa.Array) -> pa.Array:
        parts = [
            compute(*(column[block] for column in columns))
            for block in blocks(columns[0])
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts)

    return arrow_udf(over_blocks, returns)


def map_batches(
    rows: DataFrame, process: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """``mapInArrow``, after which the worker gives back memory that it would hold while idle."""

    def process_and_release(batches: Batches) -> Batches:
        yield from process(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_and_release, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts that are not null, end to end, and the offsets of the texts."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers one to one, by the finalizer of SplitMix64."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers = (numbers ^ numbers >> shift) * np.uint64(factor)
    return numbers ^ numbers >> 31


def hash_bytes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole value, none of which may be null, without a call per value.

    It is the sum over the value's pieces of eight bytes, each scrambled with the bytes left.
    """
    data, offsets = flatten_bytes(values)
    from_each_byte = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )

    def pieces(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        left = (ends - starts).view(np.uint64)
        return mix64(
            from_each_byte[starts] << 64 - 8 * np.minimum(left, 8) ^ mix64(left)
        )

    # Most words are a single piece, so only the longer ones are cut up and summed.
    hashes = pieces(offsets[:-1], offsets[1:])
    longer = np.flatnonzero(np.diff(offsets) > 8)
    starts, ends = offsets[longer] + 8, offsets[longer + 1]
    n_pieces = (ends - starts + 7) // 8
    first = lengths_to_offsets(n_pieces)
    starts = np.repeat(starts - 8 * first[:-1], n_pieces) + 8 * np.arange(first[-1])
    totals = np.cumsum(np.pad(pieces(starts, np.repeat(ends, n_pieces)), (1, 0)))
    hashes[longer] += np.diff(totals[first])
    return hashes


def make_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """The runs of ``values`` between offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, numbered through: text ``t`` has ``first[t]:first[t + 1]``."""

    values: pa.Array
    first: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The number of the text that each of these words lies in."""
        return np.searchsorted(self.first, words, side="right") - 1

    def char_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where the words ``start:stop`` lie in their text, in code points from 0."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)

        def code_points(byte: np.ndarray) -> np.ndarray:
            return byte - np.searchsorted(continuations, byte)

        origin = code_points(self.text_offsets[self.text_of(starts)])
        ends = code_points(self.byte_ends[stops - 1])
        return code_points(self.byte_starts[starts]) - origin, ends - origin

    def counts(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """The vocabulary, and for each distinct word of each text: text, entry and frequency."""
        coded = self.values.dictionary_encode()
        texts = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        pairs, counts = np.unique(
            texts << 32 | coded.indices.to_numpy(), return_counts=True
        )
        return coded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts


def tokenize_texts(texts: pa.Array, beyond_ascii: bool = False) -> TokenizedTexts:
    """Split texts at ASCII characters other than letters and digits, and lower-case A-Z.

    ``beyond_ascii`` lower-cases all scripts, and splits at typographic punctuation as well.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts) if beyond_ascii else texts)
    letters = bytearray(data).translate(_WORD_BYTES)
    folded = np.frombuffer(letters, np.uint8)
    if beyond_ascii:
        _blank_punctuation(folded)
    inside = folded != 0
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    values = split_bytes(
        letters.translate(None, b"\0"), lengths_to_offsets(ends - starts)
    )
    return TokenizedTexts(
        values, np.searchsorted(starts, offsets), starts, ends, data, offsets
    )


def _blank_punctuation(data: np.ndarray) -> None:
    """Zero the characters U+0080-00BF, U+2000-203F and U+3000-303F in valid UTF-8."""
    latin = np.flatnonzero(data == 0xC2)
    wide = np.flatnonzero(data | 1 == 0xE3)
    wide = wide[data[wide + 1] == 0x80]
    data[np.concatenate([latin, latin + 1, wide, wide + 1, wide + 2])] = 0
