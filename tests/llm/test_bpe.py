"""Test byte-level BPE against tiktoken's encoding of each full text."""

import random

import pytest
import tiktoken
from pyspark.sql.functions import col

from shelflake.llm import bpe
from shelflake.llm.queries import RANKS_FILE
from shelflake.llm.vocabulary import get_vocabulary_path
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_vocabulary_path(RANKS_FILE))


def assert_round_trip(spark, ranks, docs, **options):
    reference_encoding = tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        {
            "doc_id": doc_id,
            "ids": reference_encoding.encode_ordinary(text or ""),
            "data": (text or "").encode(),
        }
        for doc_id, text in docs
    ]
    encoded = bpe.encode(with_clashing_columns(corpus(spark, docs)), ranks, **options)
    assert_same_rows(
        encoded.withColumn("data", bpe.decode(spark, "ids", ranks)), expected
    )


@pytest.mark.parametrize("block_bytes", [bpe.BLOCK_BYTES, 300])
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, block_bytes):
    rng = random.Random(2)
    docs = [
        (doc_id, f"the the {generate_random_text(rng, 20)}.") for doc_id in range(60)
    ] + make_edge_case_documents()
    assert_round_trip(spark, ranks, docs, block_bytes=block_bytes)


def test_unicode_pretokenization_matches_tiktoken(spark, ranks):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f" {c}'s {c}1 " for c in characters[offset::20]) for offset in range(20)
    ]
    assert_round_trip(spark, ranks, list(enumerate(texts)))


def test_very_long_word_is_encoded_without_splitting(spark, ranks):
    assert_round_trip(spark, ranks, [(1, "ab" * 40_000), (2, " " * 30_000 + "x")])


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_empty_input_produces_no_token_ids(spark, ranks, docs):
    assert_round_trip(spark, ranks, docs)


def test_invalid_utf8_is_encoded_as_replacement_character(spark, ranks):
    # The 0xFF byte is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    (data,) = bpe.encode(docs, ranks).select(bpe.decode(spark, "ids", ranks)).first()
    assert data.decode() == "a�"


def test_unknown_token_ids_decode_to_null(spark, ranks):
    ids = spark.sql(
        "VALUES array(64, 65), array(), array(64, 99999), array(-1), array(NULL), NULL"
    )
    decoded = ids.select(bpe.decode(spark, col("col1"), ranks)).collect()
    assert [data for (data,) in decoded] == [b"ab", b"", None, None, None, None]
