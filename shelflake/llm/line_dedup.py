"""Remove exact and near-duplicate lines across a corpus.

1. Lines with the same normalized text are reduced to their first occurrence before the shuffle, so
   a line that appears in every document shuffles only one row per task.
2. The SimHash fingerprints of the distinct lines are joined on pigeonhole blocks, without text.
3. Text is fetched only for lines with a candidate match, which are joined again to verify their
   edit similarity. Each pair is verified only in the first grid that it shares.
4. Verified pairs form connected components, and each component keeps its first occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from shelflake.llm.cell_screening import find_candidate_grids
from shelflake.llm.cells import CHUNK_SIZE, link_close_codes, pigeonhole_masks
from shelflake.llm.corpus import (
    deduplicate_documents,
    document_key,
    store,
    unpack_row,
    sanitize_text,
)
from shelflake.llm.line_similarity import (
    SKETCH_TYPE,
    are_similar,
    normal_forms,
    compute_sketches,
)
from shelflake.llm.text_arrays import blockwise_udf, make_list_array, make_struct_array
from shelflake.operators.columns import with_columns_evaluated_once
from shelflake.operators.components import connected_components

_LINES_TYPE = f"array<struct<sketch: {SKETCH_TYPE}, doubtful: string>>"


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for treating two lines as duplicates.

    The fingerprints must agree on all but ``differing_blocks`` of ``blocks`` blocks (always true
    within that Hamming distance) and differ in at most ``max_distance`` bits. The word-level edit
    similarity must then be at least ``min_similarity``. Lines with no letter or digit, or with
    fewer than ``min_chars`` characters, are excluded from matching and always retained.
    """

    min_similarity: float = 0.8
    blocks: int = 5
    differing_blocks: int = 3
    max_distance: int = 7
    min_chars: int = 1

    def applies_to(self, line: Column) -> Column:
        """Return whether a line is eligible for deduplication."""
        is_long_enough = substring(line, self.min_chars, 1) != ""
        return is_long_enough & line.rlike(r"[\p{L}\p{N}]")


def drop_repeated_lines(
    docs: DataFrame,
    config: LineMatchConfig = LineMatchConfig(),
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Deduplicate the lines of ``text``, keeping the first occurrence in each duplicate group.

    Occurrences are ordered by ``doc_id``, nulls last, then by line number; a hash breaks ties
    between different texts with the same id. Duplicates within a document are also removed. Adds
    ``n_lines`` and ``n_dropped_lines``, replacing any existing columns with those names. A null
    text stays null and has no lines, and a text with every line removed becomes empty. Rows with
    the same id and text are treated as one document and returned once.
    """
    distinct_lines = store(_find_first_occurrences(docs, config), "lines")
    fingerprint = col("fingerprint")
    masks = pigeonhole_masks(config.blocks, config.differing_blocks)
    hashed_lines = distinct_lines.filter(fingerprint.isNotNull())
    candidate_grids = find_candidate_grids(
        hashed_lines, "line", fingerprint, masks, config.max_distance, chunk_size
    )
    candidates = store(distinct_lines.join(candidate_grids, "line"), "suspects")
    candidates = store(_with_words(candidates, docs), "suspect_words")

    verify = partial(_verify_similarity, config.min_similarity)
    edges = link_close_codes(
        candidates.drop("place"),
        "line",
        fingerprint,
        col("masks"),
        config.max_distance,
        verify,
        chunk_size,
    )
    components = connected_components(edges)
    members = candidates.join(components.withColumnRenamed("node", "line"), "line")
    retained = store(
        _select_retained_lines(distinct_lines, members.select("component", "place")),
        "kept_lines",
    )
    return _rebuild_documents(
        deduplicate_documents(docs).join(retained, "key", "left"), config
    )


def _split_lines(text_col: str) -> Column:
    return split(sanitize_text(text_col), "\n")


def _find_first_occurrences(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return one row per normalized line, with a ``line`` id and its first location (``place``).

    Lines too short to allow any edit can only match exactly, so their fingerprint is null.
    """
    lines = blockwise_udf(partial(_sketch_lines, config.min_chars), _LINES_TYPE)(
        sanitize_text()
    )
    # Compute the key in a separate projection, or each exploded line would carry its whole document.
    keyed_docs = docs.select(document_key().alias("key"), lines.alias("lines"))
    unchecked_text = col("line.doubtful")
    sketches = (
        keyed_docs.select("key", posexplode_outer("lines").alias("no", "line"))
        .filter(unchecked_text.isNull() | config.applies_to(unchecked_text))
        .select("key", "no", "line.sketch")
    )
    allows_edits = (
        F.round((col("sketch.n_words") + 1) * (1 - config.min_similarity), 9) >= 1
    )
    fingerprint = when(allows_edits, col("sketch.fingerprint")).alias("fingerprint")
    return (
        sketches.select(
            "sketch.digest", fingerprint, struct("key", "no").alias("place")
        )
        .groupBy("digest", "fingerprint")
        .agg(F.min("place").alias("place"))
        .select(monotonically_increasing_id().alias("line"), "fingerprint", "place")
    )


def _sketch_lines(min_chars: int, texts: pa.Array) -> pa.Array:
    """Compute the ``sketch`` of every line in each text.

    A line with an ASCII letter or digit at or after position ``min_chars`` is always eligible.
    Other lines are returned in ``doubtful`` for a further check, so that only ``applies_to`` needs
    to handle Unicode.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    suffixes = pc.utf8_slice_codeunits(lines, min_chars - 1) if min_chars > 1 else lines
    unchecked_text = pc.if_else(
        pc.match_substring_regex(suffixes, "[A-Za-z0-9]"), None, lines
    )
    return make_list_array(
        line_lists.offsets,
        make_struct_array(sketch=compute_sketches(lines), doubtful=unchecked_text),
    )


def _with_words(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each line's normalized text as ``words``, read from the document it first occurs in."""
    lines_by_doc = lines.groupBy(col("place.key").alias("key")).agg(
        collect_list(struct(*lines.columns)).alias("wanted")
    )
    source_docs = deduplicate_documents(docs.select("doc_id", "text")).join(
        lines_by_doc, "key"
    )
    line_structs = transform(
        "wanted", lambda line: line.withField("text", get("lines", line["place"]["no"]))
    )
    exploded = with_columns_evaluated_once(
        source_docs, lines=_split_lines("row.text")
    ).select(inline(line_structs))
    return exploded.select(
        *lines.columns, blockwise_udf(normal_forms, "binary")("text").alias("words")
    )


def _verify_similarity(
    min_similarity: float, rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    pairs = zip(
        rows["words"].take(left).to_pylist(), rows["words"].take(right).to_pylist()
    )
    return np.array(
        [are_similar(a.split(), b.split(), min_similarity) for a, b in pairs], bool
    )


def _select_retained_lines(distinct_lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return the line numbers to retain for each document ``key``.

    A distinct line is retained if it belongs to no component or is the first in its component.
    """
    representatives = members.groupBy("component").agg(F.min("place").alias("place"))
    locations = (
        distinct_lines.selectExpr("place.*", "'distinct' AS role")
        .union(members.selectExpr("place.*", "'member'"))
        .union(representatives.selectExpr("place.*", "'leader'"))
    )

    def collect_lines(role: str) -> Column:
        return collect_list(when(col("role") == role, col("no")))

    retained = concat(
        array_except(collect_lines("distinct"), collect_lines("member")),
        collect_lines("leader"),
    )
    # Repartition first: a document's lines are spread across tasks, so map-side aggregation would
    # only build single-element lists.
    return locations.repartition("key").groupBy("key").agg(retained.alias("kept"))


def _rebuild_documents(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    docs = with_columns_evaluated_once(docs, lines=_split_lines("row.text"))
    retained = coalesce("kept", array())
    remaining = array_except(sequence(lit(0), size("lines") - 1), retained)
    exempt = F.filter(
        remaining, lambda line_no: ~config.applies_to(get("lines", line_no))
    )
    docs = with_columns_evaluated_once(
        docs, staying=sort_array(concat(exempt, retained))
    )
    text = array_join(transform("staying", lambda line_no: get("lines", line_no)), "\n")
    has_text = col("row.text").isNotNull()
    return unpack_row(
        docs,
        text=when(has_text, text),
        n_lines=when(has_text, size("lines")).otherwise(0).cast("bigint"),
        n_dropped_lines=(size("lines") - size("staying")).cast("bigint"),
    )
