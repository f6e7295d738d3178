"""Find all pairs of near-duplicate titles without an all-pairs comparison.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) with multi-word signatures. Each
title's words are sorted by ascending document frequency. A title can contain only a few words that
a near duplicate lacks, so their first shared words are reached by skipping at most that many. Each
title therefore emits a signature for every combination of prefix words within its skip budget, and
only titles with a matching signature are compared. There are no false negatives.

A signature is extended until few titles are expected to share it. One rare word is enough, while
common words combine into longer signatures, which keeps blocks small regardless of category size.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
)

from shelflake.matching.title_words import tokenize_titles_by_rarity
from shelflake.operators.tiled_join import assign_tiles, join_tiles
from shelflake.sources.scratch import materialize

MIN_SIMILARITY = Fraction(4, 5)

# These settings only affect performance. A signature is complete once its expected block size is
# small enough, it reaches the word limit, or extending it could exceed the per-title limit.
SMALL_BLOCK_SIZE = 8
MAX_SIGNATURE_WORDS = 5
MAX_SIGNATURES_PER_TITLE = 256


def find_near_duplicate_pairs(
    products: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return same-category pairs of distinct products with title Jaccard index >= ``threshold``."""
    titles = materialize(
        tokenize_titles_by_rarity(products).withColumn("length", F.size("words"))
    )
    longer_signatures, shorter_signatures = _build_signatures(titles, threshold)
    longer_tiled, shorter_tiled = assign_tiles(
        longer_signatures,
        shorter_signatures.toDF("signature", "other", "other_length"),
        ["signature"],
        "id",
        "other",
    )
    candidates = (
        join_tiles(longer_tiled, shorter_tiled, ["signature"])
        .filter("other_length < length OR (other_length = length AND other < id)")
        .filter(col("other_length") >= _ceil_fraction(col("length"), threshold))
        .select("id", "other")
        .distinct()
    )
    other_titles = titles.selectExpr(
        "id AS other", "title AS other_title", "words AS other_words"
    )
    overlaps = (
        candidates.join(titles, "id")
        .join(other_titles, "other")
        .selectExpr(
            "category",
            "least(title, other_title) AS title_a",
            "greatest(title, other_title) AS title_b",
            "size(array_intersect(words, other_words)) AS shared",
            "length + size(other_words) AS lengths",
        )
    )
    intersection_size = col("shared")
    union_size = col("lengths") - col("shared")
    # Reference the intersection only once in the predicate so the join evaluates it once per pair.
    is_similar = intersection_size >= _ceil_fraction(
        col("lengths"), threshold / (1 + threshold)
    )
    return overlaps.filter(is_similar).select(
        "category",
        "title_a",
        "title_b",
        (intersection_size / union_size).alias("similarity"),
    )


def _build_signatures(
    titles: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return ``(signature, id, length)`` rows for the longer and shorter sides of the self-join."""
    length = col("length")
    # The longer title sets the signature length limit, so the shorter covers every possible limit.
    max_match_length = floor(length * threshold.denominator / threshold.numerator).cast(
        "int"
    )
    limits = transform(
        sequence(length, max_match_length),
        lambda n: _max_signature_length(n, threshold),
    )
    is_longer = col("is_longer")
    min_overlap = when(is_longer, _ceil_fraction(length, threshold)).otherwise(
        _ceil_fraction(length, 2 * threshold / (1 + threshold))
    )
    titles_by_side = titles.withColumn("limits", array_distinct(limits)).withColumn(
        "is_longer", explode(lit([True, False]))
    )
    side_limits = when(is_longer, F.slice("limits", 1, 1)).otherwise(col("limits"))
    signatures = titles_by_side.withColumn("longest", explode(side_limits)).withColumn(
        "skips", (length - greatest(min_overlap, "longest")).cast("int")
    )
    signatures = materialize(
        _extend_signatures(signatures).select("is_longer", "signature", "id", "length")
    )
    return signatures.filter(is_longer).drop("is_longer"), signatures.filter(
        ~is_longer
    ).drop("is_longer")


def _extend_signatures(signatures: DataFrame) -> DataFrame:
    """Extend incomplete signatures with each word within the skip budget, one word per step."""
    signatures = signatures.selectExpr(
        "*", "-1 AS last", "0L AS signature", "double(category_size) AS expected"
    )
    for size in range(MAX_SIGNATURE_WORDS):
        is_complete = (
            f"{size} > 0 AND (expected <= {SMALL_BLOCK_SIZE} OR longest <= {size})"
        )
        next_positions = expr(
            f"if({is_complete}, NULL, sequence(last + 1, skips + {size}))"
        )
        # Words with equal frequencies usually form one phrase, so the second adds no selectivity.
        is_redundant = "next IS NULL OR holders[next] <=> get(holders, last)"
        selectivity = f"if({is_redundant}, 1, holders[next] / category_size)"
        signatures = (
            signatures.withColumn("next", explode_outer(next_positions))
            .filter("next IS NULL OR holders[next] > 1")
            .withColumns(
                {
                    "signature": expr(
                        "if(next IS NULL, signature, xxhash64(signature, words[next]))"
                    ),
                    "expected": expr(f"expected * {selectivity}"),
                    "last": col("next"),
                }
            )
        )
    return signatures


def _max_signature_length(length: Column, threshold: Fraction) -> Column:
    """Return the maximum signature length when the longer title has ``length`` words.

    It cannot exceed the required overlap, and a larger skip budget forces shorter signatures.
    """
    min_overlap = _ceil_fraction(length, threshold)
    limit = lit(1)
    for size in range(2, MAX_SIGNATURE_WORDS + 1):
        max_skips = max(
            s
            for s in range(MAX_SIGNATURES_PER_TITLE)
            if math.comb(s + size, size) <= MAX_SIGNATURES_PER_TITLE
        )
        limit = when(length - min_overlap <= max_skips, size).otherwise(limit)
    return least(limit, min_overlap)


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction`` rounded up to an integer."""
    return ceil(count * fraction.numerator / fraction.denominator)
