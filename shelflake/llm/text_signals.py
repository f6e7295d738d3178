"""Text quality signals, computed per row with Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from shelflake.llm.corpus import sanitize_text
from shelflake.operators.columns import with_columns_evaluated_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

_START_POSITION_MASK = (1 << 31) - 1


def compute_text_signals(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts per full text (all 0 for null text).

    * ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their code points.
    * ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by any 8-word window that occurs more than once.
    """
    text = col("text")
    signals = with_columns_evaluated_once(
        docs.select(
            struct(*passthrough_cols).alias("carried"), sanitize_text().alias("text")
        ),
        words=_bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), _word_counts),
        lines=_bind_once(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            _line_counts,
        ),
        n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)).cast("bigint"),
    )
    return signals.select(
        "carried.*",
        "words.n_words",
        "words.word_chars",
        "n_symbols",
        "lines.n_lines",
        "lines.n_dup_lines",
        "words.n_repeat_words",
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once without copying it into a row."""
    return transform(array(value), func)[0]


def _counts_struct(**counts: Column) -> Column:
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _line_counts(lines: Column) -> Column:
    n_lines = size(lines)
    return _counts_struct(
        n_lines=n_lines, n_dup_lines=n_lines - size(array_distinct(lines))
    )


def _word_counts(words: Column) -> Column:
    return _counts_struct(
        n_words=size(words),
        word_chars=length(concat_ws("", words)),
        n_repeat_words=_bind_once(
            _find_repeated_window_starts(words), _count_covered_words
        ),
    )


def _find_repeated_window_starts(words: Column) -> Column:
    """Return the sorted start positions of word windows that occur more than once.

    Each window's hash and start position are packed into one integer. Only windows with matching
    hashes are expanded to text for an exact comparison.
    """

    def pack_windows(word_hashes: Column) -> Column:
        def pack_window(_: Column, start: Column) -> Column:
            window_hash = xxhash64(F.slice(word_hashes, start + 1, REPEAT_WINDOW))
            return window_hash.bitwiseAND(~_START_POSITION_MASK).bitwiseOR(start)

        n_windows = greatest(size(word_hashes) - REPEAT_WINDOW + 1, lit(0))
        return transform(F.slice(word_hashes, 1, n_windows), pack_window)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(_START_POSITION_MASK).cast("int")
        text = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(text.alias("text"), start.alias("start"))

    packed_windows = _bind_once(
        transform(words, lambda word: xxhash64(word)), pack_windows
    )
    candidates = _find_duplicates_by_key(
        packed_windows, lambda packed: packed.bitwiseAND(~_START_POSITION_MASK)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, unpack_window), lambda window: window["text"]
    )
    return sort_array(duplicates["start"])


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements whose key occurs more than once. Elements must sort by key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            preceding = get(sorted_values, index - 1)
            following = get(sorted_values, index + 1)
            return (key(value) == key(preceding)) | (key(value) == key(following))

        return F.filter(sorted_values, is_duplicate)

    return _bind_once(sort_array(values), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda total, words: total + words)
