"""Find each product's nearest neighbours in its category by IDF-weighted title cosine similarity.

The search uses an LSH forest (Bawa, Condie and Ganesan, WWW 2005) regardless of category size. Each
tree samples a word order biased towards high weights, sorts titles by their words in that order,
and splits the result into blocks, so similar titles tend to share a block. Each block is scored as
one matrix product within a task, which emits only the top matches per title. Each title therefore
needs at most ``trees * block_size`` comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    desc,
    explode,
    floor,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelflake.matching.title_words import tokenize_titles_by_rarity
from shelflake.operators.lookup import attach
from shelflake.operators.ranking import top_k
from shelflake.operators.running import with_offset
from shelflake.sources.scratch import materialize

NUM_NEIGHBOURS = 5
NUM_TREES = 12
BLOCK_SIZE = 256

_PAIR_SCHEMA = "id bigint, other bigint, similarity double"
_WORDS_PER_SLICE = 1024
# Round similarities so that floating-point summation order does not affect ties.
_DECIMAL_PLACES = 14


def find_nearest_titles(
    products: DataFrame,
    k: int = NUM_NEIGHBOURS,
    trees: int = NUM_TREES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours of each distinct product in its category.

    A word in ``d`` of a category's ``n`` titles has IDF weight ``ln(n / d)``. Similarities are
    exact, but a closer neighbour may be missed; more trees or larger blocks improve recall.
    """
    titles = materialize(_to_unit_vectors(tokenize_titles_by_rarity(products)))
    blocks = _partition_into_blocks(titles, trees, block_size).groupBy(
        "category", "tree", "block"
    )
    candidates = blocks.applyInArrow(
        lambda block: _find_block_neighbours(block, k), _PAIR_SCHEMA
    )
    pairs = candidates.groupBy("id", "other").agg(
        F.max("similarity").alias("similarity")
    )
    # Titles are only tie-breakers, so join them just for pairs that can still rank in the top k.
    rank = F.rank().over(Window.partitionBy("id").orderBy(desc("similarity")))
    pairs = pairs.withColumn("rank", rank).filter(col("rank") <= k).drop("rank")

    other_titles = titles.selectExpr("id AS other", "title AS similar_title")
    pairs_with_titles = attach(
        materialize(pairs), other_titles, ["other"], spread_by="id"
    )
    ranked = top_k(pairs_with_titles, ["id"], [desc("similarity"), "similar_title"], k)
    return ranked.join(titles, "id").select(
        "category", "title", "similar_title", "place", "similarity"
    )


def _to_unit_vectors(titles: DataFrame) -> DataFrame:
    """Build L2-normalised IDF vectors, keeping only entries that can contribute to a similarity."""
    category_size = col("category_size")

    def idf(doc_freq: Column) -> Column:
        return log(category_size / doc_freq)

    def build_entry(word: Column, doc_freq: Column) -> Column:
        weight = (idf(doc_freq) / col("norm")).alias("weight")
        return when(
            (doc_freq > 1) & (doc_freq < category_size),
            struct(word.alias("word"), weight),
        )

    squared_norm = aggregate(
        "holders", lit(0.0), lambda acc, freq: acc + idf(freq) ** 2
    )
    return titles.withColumn("norm", sqrt(squared_norm)).select(
        "id",
        "category",
        "title",
        xxhash64("category", "title").alias("lot"),
        array_compact(zip_with("words", "holders", build_entry)).alias("vector"),
    )


def _partition_into_blocks(titles: DataFrame, trees: int, block_size: int) -> DataFrame:
    """Assign each title a block per tree, sorting without vectors and joining them back after."""

    def sample_sort_key(entry: Column) -> Column:
        # Exponential race: a word sorts first with probability equal to its squared-norm share.
        uniform = (xxhash64("tree", entry["word"]).bitwiseAND(2**32 - 1) + 1) / 2**32
        arrival_time = -log(uniform) / entry["weight"] ** 2
        return struct(arrival_time.alias("time"), entry["word"].alias("word"))

    vectors = titles.filter(size("vector") > 0).select(
        "id", "category", "lot", "vector"
    )
    paths = vectors.withColumn("tree", explode(lit(list(range(trees))))).withColumns(
        {
            "path": sort_array(transform("vector", sample_sort_key))["word"],
            "turn": F.hash("tree", "lot"),
        }
    )
    keys = ["tree", "category"]
    order_by = ["path", "turn"]
    offsets = with_offset(
        paths.drop("lot", "vector"), keys, order_by, lit(1), drop_order=True
    )
    block = floor(col("offset") / block_size).alias("block")
    return vectors.join(offsets.select("id", "tree", block), "id")


def _find_block_neighbours(block: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest neighbours of each title within a block."""
    block = block.sort_by("lot")
    ids = block["id"].to_numpy()
    cosines = _compute_cosine_similarities(block["vector"].combine_chunks())
    np.fill_diagonal(cosines, 0)
    row_indices = np.arange(len(ids))
    neighbours_by_rank = []
    for _ in range(k):
        nearest = cosines.argmax(axis=1)
        similarity = np.minimum(cosines[row_indices, nearest], 1.0)
        neighbours = pa.table(
            {"id": ids, "other": ids[nearest], "similarity": similarity}
        )
        neighbours_by_rank.append(neighbours.filter(similarity > 0))
        cosines[row_indices, nearest] = 0
    return pa.concat_tables(neighbours_by_rank)


def _compute_cosine_similarities(vectors: pa.ListArray) -> np.ndarray:
    """Compute pairwise dot products over shared words, one slice at a time to bound memory."""
    words, weights = (field.to_numpy() for field in vectors.flatten().flatten())
    row_indices = vectors.value_parent_indices().to_numpy()
    vocabulary, doc_freqs = np.unique(words, return_counts=True)
    shared_words = vocabulary[doc_freqs > 1]
    cosines = np.zeros((len(vectors), len(vectors)))
    for start in range(0, len(shared_words), _WORDS_PER_SLICE):
        word_slice = shared_words[start : start + _WORDS_PER_SLICE]
        mask = np.isin(words, word_slice)
        matrix = np.zeros((len(vectors), len(word_slice)))
        matrix[row_indices[mask], np.searchsorted(word_slice, words[mask])] = weights[
            mask
        ]
        cosines += matrix @ matrix.T
    return cosines.round(_DECIMAL_PLACES)
