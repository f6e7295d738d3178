"""Batch keyword search over product titles.

Requests with the same words and category share one search, and searches are joined to buckets
rather than titles. A bucket (the ``shelf`` column) represents a word set scoped to one category or
to all. A search with at most one word has its own bucket. For multi-word searches, each title is
reduced to the words those searches use, and titles with the same reduced set share a bucket. Such a
search is joined only to buckets containing both of its two rarest words, so a two-word search
produces no false positives.

With a budget filter, buckets cannot be pruned to their top k in advance, and the total number of
matches grows as requests times offers. ``build_shortlist`` therefore matches and prunes within the
same task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    greatest,
    instr,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    substr,
    substring_index,
    when,
    xxhash64,
)

from shelflake.functions.text import words
from shelflake.operators.budget_join import price_limit
from shelflake.operators.columns import collect_sorted_structs
from shelflake.operators.lookup import attach
from shelflake.operators.ranking import top_k
from shelflake.operators.tiled_join import TILE_SIDE, assign_tiles, join_tiles
from shelflake.sources.scratch import materialize

MAX_RESULTS = 5
# ``build_shortlist`` searches each tile via an index, so its tiles can be far larger than a join's.
INDEXED_TILE_SIDE = 32_000

_OUTPUT_COLUMNS = ["category", "title", "price", "reviews"]
_ANCHOR_KEYS = ["scope", "word"]


def search_titles(
    offers: DataFrame,
    requests: DataFrame,
    count: int = MAX_RESULTS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return each request's most-reviewed offers matching all keywords, with the match count."""
    keyword_requests = requests.filter(size(words(col("keywords"))) > 0)
    searches = keyword_requests.select("request_id", build_search_key())
    bucketed_offers, search_buckets = assign_search_buckets(
        offers.select(_OUTPUT_COLUMNS), searches, tile_side
    )

    order = [desc("reviews"), "price", "title", "category"]
    bucket_sizes = bucketed_offers.groupBy("shelf").count()
    top_per_bucket = top_k(bucketed_offers, ["shelf"], order, count).join(
        bucket_sizes, "shelf"
    )
    # No bucket is a hot key: only searches for a subset of its words map to it.
    candidates = search_buckets.join(top_per_bucket, "shelf")
    match_counts = (
        candidates.filter("place = 1")
        .groupBy("search")
        .agg(F.sum("count").alias("matches"))
    )
    search_results = top_k(candidates, ["search"], order, count).join(
        match_counts, "search"
    )
    request_results = attach(
        searches,
        search_results.drop("shelf", "count"),
        ["search"],
        spread_by="request_id",
    )
    return request_results.select("request_id", "place", *_OUTPUT_COLUMNS, "matches")


def build_search_key() -> Column:
    """Build a canonical string key from a request's ``keywords`` and ``category``."""
    return _build_word_set_key(
        words(col("keywords")), _build_scope_key(col("category"))
    ).alias("search")


def assign_search_buckets(
    offers: DataFrame, searches: DataFrame, tile_side: int = TILE_SIDE
) -> tuple[DataFrame, DataFrame]:
    """Return the offers exploded by bucket (``shelf``) and the ``search``-to-bucket mapping.

    A search's buckets contain only its matches, and each match is in exactly one of them. A
    search without words matches all offers in its scope.
    """
    search_terms = materialize(
        _explode_terms(searches.select("search").distinct(), "search")
    )
    is_multi_word = size("words") > 1
    term_usage = search_terms.groupBy(*_ANCHOR_KEYS).agg(
        bool_or(~is_multi_word).alias("alone"),
        bool_or(is_multi_word).alias("with_others"),
    )
    offers_with_ids = materialize(
        offers.withColumn("offer", monotonically_increasing_id())
    )
    postings = offers_with_ids.select(
        "offer",
        _explode_offer_scopes(),
        # Add an empty token to every title so that searches without words match it.
        explode(array_append(words(col("title")), "")).alias("word"),
    )
    offer_terms = (
        attach(postings, term_usage, _ANCHOR_KEYS, spread_by="offer")
        .groupBy("offer", "scope")
        .agg(
            collect_list(when(col("alone"), concat("word", "scope"))).alias("shelves"),
            collect_list(when(col("with_others"), col("word"))).alias("words"),
        )
    )
    bucket_keys = array_append(
        "shelves", when(is_multi_word, _build_word_set_key(col("words"), col("scope")))
    )
    assignments = offer_terms.select(
        "offer", explode(array_compact(bucket_keys)).alias("shelf")
    )
    bucketed_offers = materialize(
        assignments.join(offers_with_ids, "offer").drop("offer")
    )

    bucket_terms = _explode_terms(
        bucketed_offers.select("shelf").distinct(), "shelf"
    ).filter(is_multi_word)
    multi_word_matches = _match_searches_to_buckets(
        search_terms.filter(is_multi_word), materialize(bucket_terms), tile_side
    )
    direct_matches = search_terms.filter(~is_multi_word).selectExpr(
        "search", "search AS shelf"
    )
    return bucketed_offers, materialize(direct_matches.union(multi_word_matches))


def build_shortlist(
    offers: DataFrame,
    requests: DataFrame,
    count: int,
    tile_side: int = INDEXED_TILE_SIDE,
) -> DataFrame:
    """Return candidates for each ``search``, including the top ``count`` within each ``budget``.

    Offers need ``category``, ``title``, ``price`` and a unique ``choice`` struct that sorts best
    first. Requests and offers are tiled within each scope, and each tile emits its local top
    ``count`` per request as ``search``, ``price`` and ``choice``.
    """
    search_budgets = requests.select(
        "search", price_limit(col("budget")).alias("budget")
    ).distinct()
    searches = materialize(search_budgets).withColumns(
        {**_parse_word_set_key("search"), "lot": xxhash64("search", "budget")}
    )
    scoped_offers = offers.select(_explode_offer_scopes(), "title", "price", "choice")
    searches, scoped_offers = assign_tiles(
        searches, scoped_offers, ["scope"], "lot", "choice", tile_side
    )
    scoped_offers = scoped_offers.withColumn("words", words(col("title"))).drop("title")

    tiles = searches.groupBy("scope", "tile").cogroup(
        scoped_offers.groupBy("scope", "tile")
    )
    schema = f"search string, {offers.select('price', 'choice').schema.toDDL()}"
    return tiles.applyInArrow(
        lambda left, right: _top_offers_within_budget(left, right, count), schema
    ).distinct()


def _top_offers_within_budget(
    requests: pa.Table, offers: pa.Table, count: int
) -> pa.Table:
    """Return a tile's offers that rank in a search's top ``count`` for any of its budgets."""
    choice_fields = offers.select(["choice"]).flatten()
    sort_keys = [
        (field, "ascending")
        for field in map(pc.field, range(choice_fields.num_columns))
    ]
    offers = offers.take(
        pc.sort_indices(choice_fields, sort_keys, null_placement="at_start")
    )
    prices = offers["price"].to_numpy()

    requests = requests.sort_by("search")
    budgets = requests["budget"].to_numpy()
    run_ends = pc.run_end_encode(
        requests["search"].combine_chunks()
    ).run_ends.to_numpy()
    searches = requests.take(run_ends - 1)
    selected_indices = []
    for start, end, match_indices in zip(
        [0, *run_ends], run_ends, _iter_matching_rows(searches, offers)
    ):
        top_indices = set()
        if len(match_indices):
            match_prices = prices[match_indices]
            for budget in budgets[start:end]:
                top_indices.update(
                    match_indices[match_prices <= budget][:count].tolist()
                )
        selected_indices.append(list(top_indices))
    selected_indices = pa.array(selected_indices, pa.list_(pa.int64()))
    top_offers = offers.select(["price", "choice"]).take(selected_indices.flatten())
    return top_offers.add_column(
        0, "search", searches["search"].take(selected_indices.value_parent_indices())
    )


def _iter_matching_rows(searches: pa.Table, offers: pa.Table) -> Iterator[np.ndarray]:
    """For each search, yield the sorted row indices of offers containing all of its ``words``."""
    vocabulary = pc.list_flatten(searches["words"]).unique()
    offer_words = offers["words"].combine_chunks()
    word_ids = (
        pc.index_in(offer_words.flatten(), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    rows_by_word = offer_words.value_parent_indices().to_numpy()[
        np.argsort(word_ids, kind="stable")
    ]
    end_offsets = np.bincount(word_ids, minlength=len(vocabulary)).cumsum()
    inverted_index = {
        **dict(zip(vocabulary.to_pylist(), np.split(rows_by_word, end_offsets))),
        "": np.arange(len(offer_words)),
    }
    for search_words in searches["words"].to_pylist():
        indices, *other_postings = sorted(
            map(inverted_index.get, search_words), key=len
        )
        for postings in other_postings:
            indices = indices[
                postings.take(postings.searchsorted(indices), mode="clip") == indices
            ]
        yield indices


def _explode_offer_scopes() -> Column:
    return explode(
        array(_build_scope_key(col("category")), _build_scope_key(lit(None)))
    ).alias("scope")


def _build_scope_key(category: Column) -> Column:
    """Encode the search scope as a join key: ``/`` for all categories, ``/=name`` for one."""
    return concat_ws("=", lit("/"), category)


def _build_word_set_key(word_set: Column, scope: Column) -> Column:
    return concat(concat_ws(" ", sort_array(word_set)), scope)


def _parse_word_set_key(key_column: str) -> dict[str, Column]:
    # Words never contain a slash, so the first slash in a key marks the start of the scope.
    return {
        "scope": substr(key_column, instr(key_column, "/")),
        "words": split(substring_index(key_column, "/", 1), " "),
    }


def _explode_terms(df: DataFrame, key_column: str) -> DataFrame:
    """Explode search or bucket keys into one row per ``word``, with ``scope`` and all ``words``."""
    return (
        df.select(key_column)
        .withColumns(_parse_word_set_key(key_column))
        .withColumn("word", explode("words"))
    )


def _match_searches_to_buckets(
    search_terms: DataFrame, bucket_terms: DataFrame, tile_side: int
) -> DataFrame:
    """Return matching (``search``, ``shelf``) rows by joining an inverted index of word pairs."""
    word_counts = bucket_terms.groupBy(*_ANCHOR_KEYS).count()
    terms_with_counts = attach(
        search_terms, word_counts, _ANCHOR_KEYS, spread_by="search", how="left"
    )
    # A word missing from every bucket has a null count, so it sorts first and yields no matches.
    words_by_rarity = collect_sorted_structs("count", "word")["word"].alias("wanted")
    rarest_words = [col("wanted")[index] for index in (0, 1)]
    search_word_pairs = materialize(
        terms_with_counts.groupBy("search", "scope")
        .agg(words_by_rarity)
        .withColumns(
            {"word": least(*rarest_words), "second_word": greatest(*rarest_words)}
        )
    )
    bucket_word_pairs = bucket_terms.withColumn("second_word", explode("words")).filter(
        "word < second_word"
    )
    join_keys = [*_ANCHOR_KEYS, "second_word"]
    tiles = assign_tiles(
        search_word_pairs, bucket_word_pairs, join_keys, "search", "shelf", tile_side
    )
    candidates = join_tiles(*tiles, join_keys)
    return candidates.filter("size(array_except(wanted, words)) = 0").select(
        "search", "shelf"
    )
