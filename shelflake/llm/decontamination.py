"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word windows (n-grams) are hashed into a broadcast index. Each task hashes the
windows of its documents, looks them up, and verifies every match word by word, so hash collisions
never cause false positives. The corpus is not shuffled.

A window is ``window`` consecutive words of an item; a shorter item counts as a single window. Words
are runs of ASCII letters, digits and any other script, with A-Z lower-cased. A benchmark larger
than ``index_bytes`` is split into chunks of that size, and the corpus is scanned once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from shelflake.llm.corpus import store, unpack_row, sanitize_text
from shelflake.llm.text_arrays import (
    TokenizedTexts,
    blockwise_udf,
    tokenize_texts,
    make_list_array,
    make_struct_array,
)
from shelflake.operators.columns import with_columns_evaluated_once
from shelflake.operators.running import with_offset
from shelflake.sources.scratch import materialize

WINDOW_WORDS = 10
INDEX_BYTES = 16 << 20

_SPANS_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, stop: bigint>>"
)
_FINDINGS_TYPE = f"struct<n_words: bigint, spans: {_SPANS_TYPE}, items: array<string>>"
_INITIAL_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items`` for each row of ``docs``.

    ``benchmark`` needs ``item_id`` and ``text`` columns. ``n_hit`` counts the words covered by any
    matching window. ``spans`` holds the runs of matched words, with ``start:stop`` in code points,
    and ``items`` holds the distinct ids of the matched items as sorted strings. Null texts have no
    words. Items with a null id still match, but are omitted from ``items``. Other columns are
    ignored.
    """
    scanned = _scan(docs.select("doc_id", "text"), benchmark, window, index_bytes)
    n_hit = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span["n_words"]
    )
    return scanned.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    return unpack_row(
        _scan(docs, benchmark, window, index_bytes).filter(size("spans") == 0)
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return all rows with the ``find_contamination`` spans removed. Null texts stay null."""
    cleaned_text = blockwise_udf(_remove_spans, "string")(
        sanitize_text("row.text"), "spans"
    )
    text = when(size("spans") > 0, cleaned_text).otherwise(col("row.text"))
    return unpack_row(_scan(docs, benchmark, window, index_bytes), text=text)


@dataclass(frozen=True)
class WindowIndex:
    """Hash index of benchmark windows. It is array-backed, so its ``vars()`` can be broadcast.

    ``tables`` maps each window length to the sorted hashes, each window's start offset in
    ``codes``, and each window's posting list (the indices of the items that contain it).
    """

    vocabulary: pa.Array
    codes: np.ndarray
    item_ids: pa.Array
    multiplier: int
    tables: dict[int, tuple[np.ndarray, np.ndarray, pa.ListArray]]

    @classmethod
    def of(
        cls, items: pa.Table, window: int, multiplier: int = _INITIAL_HASH_MULTIPLIER
    ) -> WindowIndex:
        """Build an index of ``items`` using the first multiplier that gives no hash collisions."""
        words = tokenize_texts(items["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        attempts = (
            (base, _build_hash_tables(words, codes, window, base))
            for base in count(multiplier, 2)
        )
        multiplier, tables = next(
            attempt for attempt in attempts if attempt[1] is not None
        )
        return cls(
            encoded.dictionary,
            codes,
            items["item_id"].combine_chunks(),
            multiplier,
            tables,
        )

    def search(self, texts: pa.Array, previous_spans: pa.ListArray) -> pa.StructArray:
        """Find the indexed windows in each text and merge their spans with ``previous_spans``."""
        words = tokenize_texts(texts)
        flat_spans = previous_spans.flatten()
        text_offsets = np.repeat(
            words.first[:-1], previous_spans.value_lengths().to_numpy()
        )
        starts = [text_offsets + flat_spans.field("first_word").to_numpy()]
        stops = [starts[0] + flat_spans.field("n_words").to_numpy()]
        packed_matches = [np.empty(0, np.int64)]
        for length, positions, entries in self._occurrences(words):
            starts.append(positions)
            stops.append(positions + length)
            text_idx, entry_idx = _unpack_distinct_pairs(
                words.text_of(positions) << 32 | entries
            )
            postings = self.tables[length][2].take(entry_idx)
            text_idx = np.repeat(text_idx, postings.value_lengths().to_numpy())
            packed_matches.append(text_idx << 32 | postings.flatten().to_numpy())
        text_idx, item_idx = _unpack_distinct_pairs(np.concatenate(packed_matches))
        return make_struct_array(
            n_words=np.diff(words.first),
            spans=_merge_spans(words, np.concatenate(starts), np.concatenate(stops)),
            items=make_list_array(
                np.searchsorted(text_idx, np.arange(len(texts) + 1)),
                self.item_ids.take(item_idx),
            ),
        )

    def _occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each window length with the start positions and table entries of its matches."""
        codes = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        max_length = max(self.tables, default=0)
        for length, positions, hashes in _iter_window_hashes(
            words, codes, max_length, self.multiplier
        ):
            if length not in self.tables:
                continue
            index_hashes, index_starts, _ = self.tables[length]
            entries = np.minimum(
                np.searchsorted(index_hashes, hashes), len(index_hashes) - 1
            )
            is_match = index_hashes[entries] == hashes
            positions = positions[is_match]
            entries = entries[is_match]
            verified = _windows_equal(
                codes, positions, self.codes, index_starts[entries], length
            )
            yield length, positions[verified], entries[verified]


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, index_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``n_words``, ``spans`` and ``items``."""
    df = docs.select(
        struct("*").alias("row"),
        array().cast(_SPANS_TYPE).alias("spans"),
        array().cast("array<string>").alias("items"),
    )
    for chunk_idx, items in enumerate(_split_benchmark(benchmark, index_bytes)):
        if chunk_idx:
            # Force a stage boundary so that no executor holds two benchmark chunks at once.
            df = store(df, "scanned")
        df = with_columns_evaluated_once(
            df, found=_match_windows(df, WindowIndex.of(items, window))
        )
        matched_items = array_union("items", array_compact("found.items"))
        df = df.select(
            "row",
            "found.n_words",
            "found.spans",
            sort_array(matched_items).alias("items"),
        )
    return df


def _match_windows(df: DataFrame, index: WindowIndex) -> Column:
    index_bc = df.sparkSession.sparkContext.broadcast(vars(index))
    search_udf = blockwise_udf(
        lambda *columns: WindowIndex(**index_bc.value).search(*columns), _FINDINGS_TYPE
    )
    return search_udf(sanitize_text("row.text"), "spans")


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in one or more chunks that exceed ``index_bytes`` by less than one item."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    items_with_offset = with_offset(items, [], ["item_id", "text"], item_bytes)
    chunks = materialize(
        items_with_offset.withColumn("part", expr(f"`offset` div {index_bytes:d}"))
    )
    for (chunk_id,) in sorted(chunks.select("part").distinct().collect()) or [(0,)]:
        yield chunks.filter(col("part") == chunk_id).select("item_id", "text").toArrow()


def _iter_window_hashes(
    words: TokenizedTexts, codes: np.ndarray, max_length: int, multiplier: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the start positions and rolling hashes of its windows.

    Windows contain only in-vocabulary words and never cross a text boundary.
    """
    can_extend = np.append(codes >= 0, False)
    positions = np.flatnonzero(can_extend)
    can_extend[words.first] = False
    hashes = np.zeros(len(positions), np.uint64)
    for length in range(1, max_length + 1):
        hashes = hashes * np.uint64(multiplier) + codes[positions + length - 1].astype(
            np.uint64
        )
        yield length, positions, hashes
        is_active = can_extend[positions + length]
        positions = positions[is_active]
        hashes = hashes[is_active]


def _build_hash_tables(
    words: TokenizedTexts, codes: np.ndarray, window: int, multiplier: int
) -> dict | None:
    """Build ``WindowIndex.tables``, or return None if two different windows have the same hash."""
    item_window_lengths = np.minimum(np.diff(words.first), window)
    tables = {}
    for length, positions, hashes in _iter_window_hashes(
        words, codes, window, multiplier
    ):
        should_index = item_window_lengths[words.text_of(positions)] == length
        if not should_index.any():
            continue
        positions = positions[should_index]
        index_hashes, first_idx, entries = np.unique(
            hashes[should_index], return_index=True, return_inverse=True
        )
        if not _windows_equal(
            codes, positions, codes, positions[first_idx][entries], length
        ).all():
            return None
        entry_idx, item_idx = _unpack_distinct_pairs(
            entries << 32 | words.text_of(positions)
        )
        postings = make_list_array(
            np.searchsorted(entry_idx, np.arange(len(index_hashes) + 1)), item_idx
        )
        tables[length] = (index_hashes, positions[first_idx], postings)
    return tables


def _windows_equal(
    codes: np.ndarray,
    starts: np.ndarray,
    other_codes: np.ndarray,
    other_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    word_matches = (
        codes[starts + i] == other_codes[other_starts + i] for i in range(length)
    )
    return np.logical_and.reduce(list(word_matches))


def _unpack_distinct_pairs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    packed = np.unique(packed)
    return packed >> 32, packed & 0xFFFFFFFF


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges within each text and return its list of spans."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    text_idx = words.text_of(starts)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_stops[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts = starts[is_span_start]
    stops = max_stops[np.roll(is_span_start, -1)]
    start, stop = words.char_spans(starts, stops)
    first_word = starts - words.first[text_idx[is_span_start]]
    spans = make_struct_array(
        first_word=first_word, n_words=stops - starts, start=start, stop=stop
    )
    return make_list_array(np.searchsorted(starts, words.first), spans)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    def clean_text(text: str, text_spans: list[dict]) -> str:
        starts = [0, *(span["stop"] for span in text_spans)]
        stops = [*(span["start"] for span in text_spans), len(text)]
        return "".join(text[start:stop] for start, stop in zip(starts, stops))

    return pa.array(map(clean_text, texts.to_pylist(), spans.to_pylist()), pa.string())
