"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from shelflake.llm import simhash
from tests.llm.corpora import (
    corpus,
    replace_random_words,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.llm.graphs import brute_force_components
from tests.support.compare import assert_same_rows, settings
from tests.support.tables import BIGINT, make_df


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
    majority = [
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(vote << bit for bit, vote in enumerate(majority)))


def make_fingerprint_df(spark, values):
    return make_df(
        spark, {"fingerprint": BIGINT}, [{"fingerprint": value} for value in values]
    )


def flip_random_bits(rng, bits, count):
    return to_signed_int64(
        bits % 2**64 ^ sum(1 << bit for bit in rng.sample(range(64), count))
    )


@pytest.mark.usefixtures("any_join_strategy")
def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    originals = [generate_random_text(rng, 300) for _ in range(12)]
    docs = list(
        enumerate(
            replace_random_words(rng, text, edits)
            for text in originals
            for edits in range(5)
        )
    )
    docs += make_edge_case_documents()
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    groups = brute_force_components(
        {bits for _, bits in fingerprints}, lambda a, b: hamming_distance(a, b) <= 4
    )
    assert max(map(len, groups.values())) > 1

    def min_doc_id(group):
        return min(
            (i for i, bits in fingerprints if bits in group and i is not None),
            default=None,
        )

    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": bits,
            "component_id": min_doc_id(groups[bits]),
        }
        for doc_id, bits in fingerprints
    ]
    actual_df = simhash.find_near_duplicate_groups(
        with_clashing_columns(corpus(spark, docs))
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(("blocks", "chunk_size"), [(5, 1000), (6, 3), (8, 10)])
def test_components_match_brute_force_across_block_counts_and_chunk_sizes(
    spark, blocks, chunk_size
):
    rng = random.Random(5)
    values = [to_signed_int64(rng.getrandbits(64)) for _ in range(20)] + [0, -1]
    for _ in range(300):
        values.append(
            flip_random_bits(rng, rng.choice(values), rng.choice([3, 4, 4, 5]))
        )
    values = {*values, *(flip_random_bits(rng, values[0], 3) for _ in range(150))}
    # These have the same popcount in every segment but a Hamming distance of 64.
    values |= {0x5555555555555555, to_signed_int64(0xAAAAAAAAAAAAAAAA)}

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        edges_df = simhash.link_fingerprints(
            make_fingerprint_df(spark, values), 4, blocks, chunk_size
        )
        edges = set(map(frozenset, edges_df.collect()))
    actual = brute_force_components(values, lambda a, b: frozenset((a, b)) in edges)
    assert actual == brute_force_components(
        values, lambda a, b: hamming_distance(a, b) <= 4
    )


def test_edge_count_is_linear_for_large_near_duplicate_group(spark):
    values = {to_signed_int64(1 << a | 1 << b) for a in range(64) for b in range(64)}
    edges_df = simhash.link_fingerprints(
        make_fingerprint_df(spark, values), 4, blocks=5, chunk_size=50
    )
    assert len(values) - 1 <= edges_df.count() < 5 * len(values)


def test_embedding_preserves_manhattan_distance_of_segment_counts(spark):
    rng = random.Random(6)
    fingerprints_df = make_fingerprint_df(
        spark, [to_signed_int64(rng.getrandbits(64)) for _ in range(50)]
    )
    rows = fingerprints_df.withColumn(
        "point", simhash.segment_counts(col("fingerprint"))
    ).collect()
    for left, right in zip(rows, rows[1:]):
        counts = [
            [(r[0] >> shift & 3).bit_count() for shift in range(0, 64, 2)]
            for r in (left, right)
        ]
        assert hamming_distance(left.point, right.point) == sum(
            abs(a - b) for a, b in zip(*counts)
        )


def test_block_count_grows_with_corpus_size():
    counts = [simhash.choose_block_count(10**power, 4) for power in range(12)]
    assert counts == sorted(counts)
    assert counts[0] == counts[6] == 6 < counts[-1]


def test_deduplication_keeps_one_row_per_group(spark):
    docs = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (5, None),
        (4, ""),
        (None, "c"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_clashing_columns(corpus(spark, docs))
    )
    expected_df = corpus(spark, [(2, "A  b"), (4, ""), (None, "c")])
    assert_same_rows(deduplicated_df, with_clashing_columns(expected_df))


def test_empty_corpus_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(corpus(spark, [])).isEmpty()
