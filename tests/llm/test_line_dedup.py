"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelflake.llm.cell_screening import find_candidate_grids
from shelflake.llm.cells import pigeonhole_masks
from shelflake.llm.line_dedup import LineMatchConfig, drop_repeated_lines
from shelflake.llm.line_similarity import (
    are_similar,
    ballots,
    normal_forms,
    compute_sketches,
)
from shelflake.llm.text_arrays import hash_bytes
from tests.llm.corpora import (
    corpus,
    replace_random_words,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.llm.graphs import brute_force_components
from tests.support.compare import assert_same_rows
from tests.support.usage import measure_shuffle_bytes

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_hash_mix(value):
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value ^ value >> 31


def plain_hash(value):
    total = 0
    for offset in range(0, len(value), 8):
        chunk = int.from_bytes(value[offset : offset + 8].rjust(8, b"\0"), "little")
        total += reference_hash_mix(chunk ^ reference_hash_mix(len(value) - offset))
    return total % 2**64


def plain_simhash(line):
    bit_sums = [0] * 64
    for word in line.encode().split():
        row_indices = [
            (plain_hash(word) >> shift) % len(ballots()) for shift in (0, 16, 32, 48)
        ]
        for bit, weight in enumerate(ballots()[row_indices].ravel().tolist()):
            bit_sums[bit] += weight * min(len(word), 8) ** 4
    return sum((total > 0) << bit for bit, total in enumerate(bit_sums))


def collect_texts_by_id(df):
    return {row.doc_id: row.text for row in df.collect()}


@settings(max_examples=1000, deadline=None, database=None)
@given(WORD_LISTS, WORD_LISTS, st.sampled_from([0, 2, 5, 8, 10]))
def test_similarity_matches_reference_edit_distance(left, right, threshold_tenths):
    expected = 10 * edit_distance(left, right) <= (10 - threshold_tenths) * max(
        len(left), len(right)
    )
    assert are_similar(left, right, threshold_tenths / 10) == expected


def test_normalization_ignores_case_whitespace_and_punctuation():
    lines = pa.array(["  “Été” — c'est ÇA, 2024!\r", "«»", ""])
    assert normal_forms(lines).to_pylist() == ["été c est ça 2024".encode(), b"", b""]


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=40)))
def test_hash_is_independent_of_array_offset(values):
    sliced = pa.array([b"before", *values, b"after"])[1:-1]
    assert hash_bytes(sliced).tolist() == list(map(plain_hash, values))


def test_fingerprints_match_reference_simhash_including_long_lines():
    rng = random.Random(7)
    lines = [
        generate_random_text(rng, n_words) for n_words in (0, 1, 2, 30, 0, 25_000, 5, 0)
    ]
    fingerprints = compute_sketches(pa.array(lines)).field("fingerprint").to_pylist()
    assert [fingerprint % 2**64 for fingerprint in fingerprints] == list(
        map(plain_simhash, lines)
    )


@pytest.mark.parametrize("n_words", [10, 5000])
def test_unrelated_fingerprints_differ_in_about_half_their_bits(n_words):
    rng = random.Random(6)
    lines = pa.array([generate_random_text(rng, n_words) for _ in range(41)])
    fingerprints = compute_sketches(lines).field("fingerprint").to_pylist()
    hamming_distances = [
        ((left ^ right) % 2**64).bit_count() for left, right in pairwise(fingerprints)
    ]
    assert 29 < sum(hamming_distances) / len(hamming_distances) < 35


@pytest.mark.usefixtures("any_join_strategy")
def test_keeps_first_line_of_each_connected_component(spark):
    rng = random.Random(8)
    lines = [generate_random_text(rng, n_words) for n_words in (2, 6, 20, 60, 60, 90)]
    lines.append(" ".join(reversed(lines[3].split())))
    for _ in range(150):
        lines.append(replace_random_words(rng, rng.choice(lines)))
    docs = [(i, "\n".join(rng.choices(lines, k=4))) for i in range(80)]
    fingerprints = {
        line: plain_simhash(line) for _, text in docs for line in text.split("\n")
    }

    def is_near_duplicate(left, right):
        differing_bits = [
            bit
            for bit in range(64)
            if (fingerprints[left] ^ fingerprints[right]) >> bit & 1
        ]
        if len(differing_bits) > 7 or len({bit % 5 for bit in differing_bits}) > 3:
            return False
        return 5 * edit_distance(left.split(), right.split()) <= len(left.split())

    components = brute_force_components(fingerprints, is_near_duplicate)
    seen = set()
    expected = {}
    assert max(map(len, components.values())) > 10
    for doc_id, text in docs:
        retained_lines = []
        for line in text.split("\n"):
            if line not in seen:
                retained_lines.append(line)
                seen |= components[line]
        expected[doc_id] = "\n".join(retained_lines)
    assert (
        collect_texts_by_id(drop_repeated_lines(corpus(spark, docs), chunk_size=2))
        == expected
    )


@pytest.mark.parametrize(("n_words", "least_caught"), [(20, 150), (80, 195)])
def test_detects_most_near_duplicates_with_one_changed_word(
    spark, n_words, least_caught
):
    rng = random.Random(9)
    lines = [generate_random_text(rng, n_words) for _ in range(200)]
    docs = [
        (1, "\n".join(lines)),
        (2, "\n".join(replace_random_words(rng, line) for line in lines)),
    ]
    dropped_counts = drop_repeated_lines(corpus(spark, docs)).select(
        "doc_id", "n_dropped_lines"
    )
    dropped_counts = dict(dropped_counts.collect())
    assert dropped_counts[1] == 0
    assert dropped_counts[2] >= least_caught


def test_similar_codes_retain_a_shared_candidate_grid(spark):
    rng = random.Random(5)
    masks = pigeonhole_masks(5, 3)
    centres = [rng.getrandbits(63) for _ in range(100)]
    # Skew the data: one cell has many codes in the first partition but only a few in the others.
    codes = [
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(5)))
        for centre in centres[:1] * 100 + centres * 3
    ]
    codes_df = spark.range(len(codes), numPartitions=4).withColumn(
        "code", lit(codes)[col("id")]
    )
    grids_by_id = dict(
        find_candidate_grids(
            codes_df, "id", col("code"), masks, 7, bucket_size=100
        ).collect()
    )
    for (left_id, left_code), (right_id, right_code) in combinations(
        enumerate(codes), 2
    ):
        shared_masks = [mask for mask in masks if not (left_code ^ right_code) & mask]
        if shared_masks and (left_code ^ right_code).bit_count() <= 7:
            assert (
                shared_masks[0] in grids_by_id[left_id]
                and shared_masks[0] in grids_by_id[right_id]
            )


def test_near_duplicates_are_not_shuffled_to_every_grid(spark):
    rng = random.Random(4)
    lines = [generate_random_text(rng, 500) for _ in range(100)]
    docs = list(
        enumerate([*lines, *(replace_random_words(rng, line) for line in lines)])
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_texts_by_id(drop_repeated_lines(corpus(spark, docs)))
    )
    assert shuffle_bytes / sum(len(text) for _, text in docs) < 7


def test_preserves_short_lines_and_lines_without_words(spark):
    docs = [
        (1, "Yes.\nAll rights reserved\n\n---\nall  RIGHTS reserved!"),
        (2, "Yes.\n\n---"),
    ]
    docs += [(None, "All rights reserved"), (3, None)]
    deduplicated_df = drop_repeated_lines(
        corpus(spark, docs), LineMatchConfig(min_chars=5)
    )
    assert set(map(tuple, deduplicated_df.collect())) == {
        (1, "Yes.\nAll rights reserved\n\n---", 5, 1),
        (2, "Yes.\n\n---", 3, 0),
        (None, "", 1, 1),
        (3, None, 0, 0),
    }


def test_deduplicates_non_latin_lines_and_preserves_symbol_only_lines(spark):
    docs = [(doc_id, "привет мир\n★★★\n你好\n") for doc_id in (1, 2)]
    assert collect_texts_by_id(drop_repeated_lines(corpus(spark, docs))) == {
        1: docs[0][1],
        2: "★★★\n",
    }


def test_returns_distinct_edge_case_documents_unchanged(spark):
    docs = with_clashing_columns(corpus(spark, make_edge_case_documents()))
    deduplicated_df = drop_repeated_lines(docs).drop("n_lines", "n_dropped_lines")
    assert_same_rows(deduplicated_df, docs.distinct())


def test_line_repeated_in_every_document_is_kept_once(spark):
    docs = [
        (doc_id, f"Subscribe to our newsletter\nd{doc_id}") for doc_id in range(3000)
    ]
    texts = collect_texts_by_id(drop_repeated_lines(corpus(spark, docs)))
    assert [
        doc_id for doc_id, text in texts.items() if not re.fullmatch(r"d\d+", text)
    ] == [0]


def test_empty_corpus_returns_no_rows(spark):
    assert drop_repeated_lines(corpus(spark, [])).isEmpty()
