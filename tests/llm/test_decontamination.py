"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pytest

from shelflake.llm import decontamination
from shelflake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.tables import BIGINT, TEXT, make_df


def benchmark(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return make_df(spark, {"item_id": BIGINT, "text": TEXT}, rows)


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(doc_id, text, items):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = tokenize_words(item_text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for start in range(len(words)):
        for stop in range(start + 1, min(start + 10, len(words)) + 1):
            if words[start:stop] in item_ids_by_ngram:
                matched_positions.update(range(start, stop))
                matched_item_ids |= item_ids_by_ngram[words[start:stop]]
    sorted_item_ids = sorted(map(str, matched_item_ids - {None}))
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len(matched_positions),
        "items": sorted_item_ids,
    }


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 500])
def test_overlap_matches_brute_force_regardless_of_index_size(spark, index_bytes):
    rng = random.Random(3)
    texts = [
        generate_random_text(rng, n_words)
        for n_words in (1, 3, 9, 10, 11, 25, 40, 40, 40)
    ]
    items = [
        *enumerate(texts, start=5),
        (100, texts[5]),
        (5, "two words"),
        (None, "straße"),
    ]
    items += [(1, None), (2, " ?! "), (3, "la " * 14), items[0]]

    def sample_excerpt():
        words = rng.choice(texts).split()
        return rng.choice([" ", ", ", "\n"]).join(
            words[rng.randrange(3) : rng.randrange(45)]
        )

    docs = [
        (
            doc_id,
            f"{sample_excerpt()} {generate_random_text(rng, doc_id % 3)} {sample_excerpt().title()}",
        )
        for doc_id in range(150)
    ]
    docs += [(200, "la " * 9), (201, "la " * 30), *make_edge_case_documents()]
    tables = corpus(spark, docs), benchmark(spark, items)
    overlap_df = find_contamination(*tables, index_bytes=index_bytes)
    assert_same_rows(
        overlap_df.drop("spans"), [reference_overlap(*doc, items) for doc in docs]
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = (
        corpus(spark, [(1, "x alpha"), (2, "beta y")])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    overlap_df = find_contamination(docs, benchmark(spark, [(1, "alpha beta")]))
    assert collect_sorted_values(overlap_df, "n_hit") == [0, 0]


def test_hash_collision_does_not_cause_false_positive():
    empty_spans = pa.array(
        [[], []], pa.list_(pa.struct({"first_word": "int64", "n_words": "int64"}))
    )
    texts = pa.array(["b a", "a b"])
    # A multiplier of 1 makes the hash independent of word order, which forces a collision.
    single_item_index = decontamination.WindowIndex.of(
        pa.table({"item_id": ["1"], "text": ["a b"]}), 10, 1
    )
    assert single_item_index.multiplier == 1
    assert single_item_index.search(texts, empty_spans).field("items").to_pylist() == [
        [],
        ["1"],
    ]

    two_item_index = decontamination.WindowIndex.of(
        pa.table({"item_id": ["1", "2"], "text": texts}), 10, 1
    )
    assert two_item_index.search(texts, empty_spans).field("items").to_pylist() == [
        ["1"],
        ["2"],
    ]


def test_removes_spans_or_documents_and_preserves_other_columns(spark):
    items = benchmark(spark, [(1, "öl und Essig")])
    docs = [(1, "Süß: öl, und ESSIG! Dann öl und essig"), (2, "öl und"), (3, None)]
    docs, decontaminated_df = (
        with_clashing_columns(corpus(spark, rows))
        for rows in (docs, [(1, "Süß: ! Dann ")])
    )
    clean_df = docs.filter("doc_id > 1")
    assert_same_rows(drop_contaminated(docs, items), clean_df)
    assert_same_rows(
        remove_contaminated_spans(docs, items), clean_df.union(decontaminated_df)
    )


def test_empty_tables_have_no_overlap(spark):
    assert find_contamination(corpus(spark, []), benchmark(spark, [(1, "a")])).isEmpty()
    (row,) = find_contamination(
        corpus(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert tuple(row) == (1, 2, 0, [], [])
