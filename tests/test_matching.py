"""Test similarity and keyword search against brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelflake.advice.search import (
    build_search_key,
    search_titles,
    assign_search_buckets,
)
from shelflake.matching.identity import compute_category_overlaps
from shelflake.matching.near_duplicates import find_near_duplicate_pairs
from shelflake.matching.neighbours import find_nearest_titles
from shelflake.plans import inputs
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    collect_rows,
    collect_sorted_values,
    extract_words,
)
from tests.support.odd_rows import EDGE_CASE_TEXTS
from tests.support.tables import (
    INPUT_SCHEMAS,
    OFFER_SCHEMA,
    make_df,
    offer,
    make_request,
)
from tests.support.usage import measure_shuffle_bytes

VOCABULARY = [f"w{i}" for i in range(60)]


@pytest.fixture(scope="module")
def products():
    """Generate offers with clusters of near-duplicate titles from a small, skewed vocabulary."""
    rng = random.Random(8)
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    titles = {"", *EDGE_CASE_TEXTS["title"]}
    for cluster in range(110):
        base = [
            *rng.choices(VOCABULARY, weights, k=rng.randint(1, 22)),
            f"model{cluster // 2}",
        ]
        titles |= {
            " ".join(base),
            " ".join(base[1:]),
            ", ".join([*base[::-1], "W59"]).upper(),
        }
    sorted_titles = sorted(titles)
    fan_offers = [offer(title, category="Fan") for title in sorted_titles[::9]]
    same_word_offers = [
        offer("same words", category=""),
        offer("Words, same", category=""),
    ]
    return (
        [offer(title, reviews=len(title) % 7 or None) for title in sorted_titles]
        + fan_offers
        + same_word_offers
    )


def compute_exact_similarities(products):
    """Return each product's nonzero cosine similarities to other products in its category."""
    cosines = {}
    for (category,), rows in group_rows(products, "category").items():
        words = {row["title"]: extract_words(row["title"]) for row in rows}
        doc_freq = Counter(
            word for title_words in words.values() for word in title_words
        )
        idf_squared = {
            word: math.log(len(words) / count) ** 2 for word, count in doc_freq.items()
        }
        norms = {
            title: math.sqrt(sum(map(idf_squared.get, title_words)))
            for title, title_words in words.items()
        }
        for title_a, title_b in combinations(words, 2):
            if dot_product := sum(
                map(idf_squared.get, words[title_a] & words[title_b])
            ):
                cosine = dot_product / norms[title_a] / norms[title_b]
                cosines.setdefault((category, title_a), {})[title_b] = cosine
                cosines.setdefault((category, title_b), {})[title_a] = cosine
    return cosines


def sum_exact_top_similarities(titles):
    """Sum the exact top five similarities of every title, using an inverted index."""
    inverted_index = defaultdict(list)
    for title_id, title in enumerate(titles):
        for word in extract_words(title):
            inverted_index[word].append(title_id)
    inverted_index = {
        word: np.array(postings) for word, postings in inverted_index.items()
    }
    idf_squared = {
        word: math.log(len(titles) / len(postings)) ** 2
        for word, postings in inverted_index.items()
    }
    norms = np.sqrt(
        [sum(map(idf_squared.get, extract_words(title))) or 1 for title in titles]
    )
    total = 0
    for title_id, title in enumerate(titles):
        dot_products = np.zeros(len(titles))
        for word in extract_words(title):
            dot_products[inverted_index[word]] += idf_squared[word]
        dot_products[title_id] = 0
        total += np.sort(dot_products / norms)[-5:].sum() / norms[title_id]
    return total


def validate_and_score_neighbours(neighbours_df, products):
    """Validate each neighbour list and return total similarity as a fraction of the optimum."""
    cosines = compute_exact_similarities(products)
    rows = sorted(collect_rows(neighbours_df), key=lambda r: r["place"])
    for product, neighbours in group_rows(rows, "category", "title").items():
        similarities = [row["similarity"] for row in neighbours]
        assert [row["place"] for row in neighbours] == [1, 2, 3, 4, 5][
            : len(neighbours)
        ]
        assert len({row["similar_title"] for row in neighbours}) == len(neighbours)
        assert similarities == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            [cosines[product][r["similar_title"]] for r in neighbours]
        )
    optimal_total = sum(
        sum(sorted(scores.values())[-5:]) for scores in cosines.values()
    )
    return sum(row["similarity"] for row in rows) / optimal_total


def test_neighbours_are_exact_when_category_fits_in_one_block(spark, products):
    assert validate_and_score_neighbours(
        find_nearest_titles(make_df(spark, OFFER_SCHEMA, products)), products
    ) == pytest.approx(1)


def test_neighbours_meet_accuracy_target_when_category_exceeds_block_size(
    spark, products
):
    neighbours_df = find_nearest_titles(
        make_df(spark, OFFER_SCHEMA, products), block_size=20
    )
    assert validate_and_score_neighbours(neighbours_df, products) >= 0.98


@pytest.mark.parametrize("merged", [False, True], ids=["as crawled", "as one category"])
def test_neighbours_reach_90_percent_of_optimal_similarity_on_sample(
    spark, samples, merged
):
    offers_df = inputs.current_offers(spark, f"{samples}/sf0.1").select(
        "category", "title"
    )
    if merged:
        offers_df = offers_df.selectExpr("'all' AS category", "title").distinct()
    category_groups = group_rows(collect_rows(offers_df), "category").values()
    assert not merged or max(map(len, category_groups)) > 5000
    optimal_total = sum(
        sum_exact_top_similarities([row["title"] for row in rows])
        for rows in category_groups
    )
    assert (
        0.9 * optimal_total
        <= sum(collect_sorted_values(find_nearest_titles(offers_df), "similarity"))
        <= optimal_total + 1e-6
    )


def test_title_vectors_are_shuffled_once_per_tree(spark):
    rng = random.Random(10)
    titles = [
        " ".join(f"w{word_id}" for word_id in rng.sample(range(5000), 60))
        for _ in range(500)
    ]
    offers_df = make_df(spark, OFFER_SCHEMA, map(offer, titles))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_rows(find_nearest_titles(offers_df, trees=12))
    )
    assert shuffle_bytes / (len(titles) * 60 * 12) < 36


def test_category_overlaps_distribute_skewed_category_across_tasks(spark, capsys):
    offers_df = spark.range(3000).selectExpr(
        "string(id) AS title",
        "explode(array('A hot one', 'c' || id % 300)) AS category",
    )
    overlaps_df = compute_category_overlaps(offers_df)
    assert collect_sorted_values(overlaps_df, "jaccard") == [10 / 3000] * 300
    overlaps_df.explain()
    assert re.search(
        r"hashpartitioning\(category_a#\d+, later#", capsys.readouterr().out
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_near_duplicates_match_brute_force_jaccard_pairs(spark, products, threshold):
    expected = []
    for (category,), rows in group_rows(products, "category").items():
        words = {row["title"]: extract_words(row["title"]) for row in rows}
        for a, b in combinations(sorted(words), 2):
            similarity = Fraction(
                len(words[a] & words[b]), len(words[a] | words[b]) or 1
            )
            if similarity >= threshold:
                pair = {"title_a": a, "title_b": b, "similarity": float(similarity)}
                expected.append({"category": category, **pair})
    assert_same_rows(
        find_near_duplicate_pairs(make_df(spark, OFFER_SCHEMA, products), threshold),
        expected,
    )


@pytest.mark.usefixtures("any_join_strategy")
def test_keyword_search_counts_and_ranks_across_tiles(spark, products):
    rng = random.Random(9)
    requests = [
        make_request(
            request_id,
            category=rng.choice(["Kettle", "Fan", None]),
            keywords=" / ".join(rng.sample(VOCABULARY[:8], rng.randrange(4))),
        )
        for request_id in range(80)
    ]
    ranked_products = sorted(
        products,
        key=lambda row: (-(row["reviews"] or 0), row["title"], row["category"]),
    )
    expected = []
    for request in filter(lambda request: request["keywords"], requests):
        matches = [
            {name: row[name] for name in ("category", "title", "price", "reviews")}
            for row in ranked_products
            if request["category"] in (None, row["category"])
            and extract_words(request["keywords"]) <= extract_words(row["title"])
        ]
        expected += [
            {
                "request_id": request["request_id"],
                "place": rank,
                **match,
                "matches": len(matches),
            }
            for rank, match in enumerate(matches[:5], start=1)
        ]
    requests_df = make_df(spark, INPUT_SCHEMAS["shopper_requests"], requests)
    assert_same_rows(
        search_titles(make_df(spark, OFFER_SCHEMA, products), requests_df, tile_side=3),
        expected,
    )


def test_common_word_searches_are_routed_to_few_buckets(spark):
    offers_df = spark.range(20_000).selectExpr(
        "'Kettle' AS category",
        "'Steel kettle M' || id || if(id % 2 = 0, ' red', ' blue') AS title",
    )
    phrases = [
        "steel",
        "kettle",
        "steel kettle",
        "red kettle",
        "blue steel kettle",
        "red blue",
    ]
    requests = [
        make_request(request_id, keywords=phrase)
        for request_id, phrase in enumerate(phrases * 100)
    ]
    searches_df = make_df(spark, INPUT_SCHEMAS["shopper_requests"], requests).select(
        build_search_key()
    )
    bucketed_offers_df, search_buckets_df = assign_search_buckets(
        offers_df, searches_df
    )
    assert (bucketed_offers_df.count(), search_buckets_df.count()) == (3 * 20_000, 6)
