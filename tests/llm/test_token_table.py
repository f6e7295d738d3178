"""Test the ORC token table against full-text encoding with the tokenizers library."""

import random
from itertools import accumulate, product

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from shelflake.llm.queries import TOKENIZER_FILE
from shelflake.llm.text_encoder import TextEncoder
from shelflake.llm.token_table import read_token_table, write_token_table
from shelflake.llm.vocabulary import (
    ID_LIST_TYPE,
    WordEncodingCache,
    read_vocabulary,
    get_vocabulary_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows, settings

EOS_TOKEN_ID = 2


def reference_token_ids(texts, file_name=TOKENIZER_FILE, special_as_text=False):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(file_name)))
    tokenizer.encode_special_tokens = special_as_text
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for t in texts
    ]


@pytest.mark.parametrize("file_name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_encoder_matches_tokenizers_library(file_name, special_as_text):
    fragments = [" ", "\n", " ", "\x1c", "a", "é", "'s", ".", "”", "1", "<|endoftext|>"]
    texts = [
        *map("".join, product(fragments, repeat=4)),
        "",
        *filter(None, EDGE_CASE_TEXTS),
        "",
    ]
    encoder = TextEncoder(
        read_vocabulary(get_vocabulary_path(file_name)), special_as_text
    )
    expected = reference_token_ids(texts, file_name, special_as_text)
    for batch_slice in (slice(7000), slice(5000, None), slice(-1, None)):
        assert (
            encoder.encode(pa.array(texts)[batch_slice], EOS_TOKEN_ID).to_pylist()
            == expected[batch_slice]
        )


@pytest.mark.parametrize(("capacity", "encoded_words"), [(1000, 3), (0, 4)])
def test_cache_returns_correct_ids_when_full(capacity, encoded_words):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return pa.array(map(list, words.to_pylist()), ID_LIST_TYPE)

    cache = WordEncodingCache(encode, capacity)
    for words in ([b"ab", b"c", b"ab"], [b"d", b"c"]):
        assert cache.ids_of(pa.array(words, pa.large_binary())).to_pylist() == list(
            map(list, words)
        )
    assert len(cache_misses) == encoded_words


@pytest.mark.usefixtures("any_join_strategy")
def test_token_ids_round_trip_in_document_order(spark, tmp_path):
    rng = random.Random(13)
    docs = [
        (i, generate_random_text(rng, i % 40)) for i in range(200)
    ] + make_edge_case_documents()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        docs_df = with_clashing_columns(corpus(spark, docs))
        write_token_table(
            docs_df, str(tmp_path), get_vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID
        )
    tokens_df = read_token_table(spark, str(tmp_path))
    expected_ids = reference_token_ids(text for _, text in docs)
    expected = [
        {"doc_id": doc[0], "ids": token_ids}
        for doc, token_ids in zip(docs, expected_ids)
    ]
    assert_same_rows(tokens_df.select("doc_id", "ids"), expected)

    rows = collect_rows(tokens_df.orderBy("start"))
    assert [r["start"] for r in rows] == [0, *accumulate(len(r["ids"]) for r in rows)][
        :-1
    ]
    files = sorted(tmp_path.glob("tokens/*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert (
        stored_doc_ids
        == [r["doc_id"] for r in rows]
        == [*sorted(stored_doc_ids[:-1]), None]
    )


def test_orc_files_have_stripes_and_indexes_for_predicate_pushdown(
    spark, tmp_path, capsys
):
    docs_df = corpus(spark, [(i, f"text {i}") for i in range(5000)])
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        tokenizer_path = get_vocabulary_path(TOKENIZER_FILE)
        write_token_table(
            docs_df, str(tmp_path), tokenizer_path, EOS_TOKEN_ID, stripe_bytes=1024
        )
    (path,) = tmp_path.glob("tokens/*.orc")
    orc_file = orc.ORCFile(path)
    assert (orc_file.nstripes > 1, orc_file.row_index_stride) == (True, 1000)

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(path)), options)
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert "kind: BLOOM_FILTER_UTF8 column: 1" in footer
    assert "DIRECT_V2" in footer

    lookup_df = read_token_table(spark, str(tmp_path)).filter("doc_id = 4321")
    lookup_df.explain("formatted")
    assert "EqualTo(doc_id,4321)" in capsys.readouterr().out
    assert [row.ids for row in lookup_df.collect()] == reference_token_ids(
        ["text 4321"]
    )


def test_empty_corpus_writes_empty_table(spark, tmp_path):
    write_token_table(
        corpus(spark, []),
        str(tmp_path),
        get_vocabulary_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    assert read_token_table(spark, str(tmp_path)).isEmpty()
