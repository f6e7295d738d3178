"""End-to-end tests for the named corpus queries and the pipeline. Injected texts are synthetic."""

import hashlib
import random
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, raise_error, sha2
from tokenizers import Tokenizer

import corpus_pipeline
from shelflake.llm import bpe, queries
from shelflake.llm.vocabulary import get_vocabulary_path
from shelflake.sources.scratch import write_scratch_table
from shelflake.sources.tables import read_table
from shelflake.sqlspec import load_sql
from tests.llm.corpora import (
    corpus,
    make_label_table,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.tables import read_input


def write_data_dir(spark, input_dir, docs, labels=(), items=()):
    documents = corpus(spark, docs).withColumn("n_chars", length("text"))
    tables = {
        "documents": with_clashing_columns(documents),
        "labels": make_label_table(spark, "toxic", labels),
        "benchmark": corpus(spark, items).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_benchmark_overlap_matches_reference_sql(spark, samples):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{samples}/sf0.01/{table}.parquet").create_view(table)
        result = conn.sql(load_sql("benchmark_overlap"))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, f"{samples}/sf0.01"), expected)


def test_token_id_digests_match_reference_tokenizer(spark, samples):
    sample_dir = f"{samples}/sf0.001"
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(queries.TOKENIZER_FILE)))
    expected_round_trips = []
    expected_stored = []
    offset = 0
    for doc in sorted(
        read_input(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = tokenizer.encode(doc["text"]).ids
        digests = [
            hashlib.sha256(data)
            for data in (np.array(ids, "<u4"), doc["text"].encode())
        ]
        expected_round_trips.append(
            (doc["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
        expected_stored.append(
            (
                doc["doc_id"],
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 2], "<u4")),
            )
        )
        offset += len(ids) + 1
    assert (
        sorted(queries.bpe_round_trip(spark, sample_dir).collect())
        == expected_round_trips
    )
    assert (
        sorted(queries.stored_token_ids(spark, sample_dir).collect()) == expected_stored
    )


@pytest.mark.parametrize(
    "query",
    [queries.simhash_groups, queries.document_shards, queries.deduplicated_lines],
)
def test_query_returns_one_row_per_document(spark, samples, query):
    doc_ids = [doc["doc_id"] for doc in read_input(samples / "sf0.001", "documents")]
    assert collect_sorted_values(
        query(spark, f"{samples}/sf0.001"), "doc_id"
    ) == sorted(doc_ids)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(17)
    footer = generate_random_text(rng, 8)
    benchmark_text = generate_random_text(rng, 12)
    long_text = generate_random_text(rng, 400)
    texts = {doc_id: generate_random_text(rng, 30) for doc_id in range(100)}
    texts |= {doc_id: f"{texts[doc_id]} snarg snarg" for doc_id in range(20)}
    texts |= {30: f"{texts[30]}\n{footer}", 31: f"{footer}\n{texts[31]}", 32: footer}
    texts |= {
        40: long_text,
        41: long_text.replace(" ", "\n"),
        50: f"{texts[50]} {benchmark_text}",
    }
    labels = [(doc_id, int(doc_id < 20)) for doc_id in texts]
    input_dir = write_data_dir(
        spark,
        tmp_path,
        [*texts.items(), *make_edge_case_documents()],
        labels,
        [(1, benchmark_text)],
    )

    docs, expected_removed_ids = read_table(spark, input_dir, "documents"), set()
    for (name, stage), stage_removed_ids in zip(
        corpus_pipeline.STAGES, [range(20), [32], [41], [50]]
    ):
        previous_docs, docs = docs, write_scratch_table(
            stage(spark, docs, input_dir), name
        )
        assert docs.dtypes == previous_docs.dtypes
        expected_removed_ids.update(stage_removed_ids)
        assert (
            texts.keys() - {row.doc_id for row in docs.collect()}
            == expected_removed_ids
        )
    assert docs.filter("n_chars <> length(text)").isEmpty()
    assert collect_sorted_values(
        docs.filter(col("text").contains(footer)), "doc_id"
    ) == [30]

    ranks = bpe.read_ranks(get_vocabulary_path(queries.RANKS_FILE))
    decoded = bpe.decode(spark, "ids", ranks).cast("string").alias("text")
    tokens = corpus_pipeline.run(spark, input_dir)
    expected = docs.selectExpr("doc_id", "nvl(text, '') AS text")
    expected = expected.withColumn("decoded_sha256", sha2("text", 256))
    assert_same_rows(tokens.select("doc_id", decoded, "decoded_sha256"), expected)


def test_deduplicates_repeated_short_lines(spark, tmp_path):
    rng = random.Random(18)
    bodies = {doc_id: generate_random_text(rng, 30) for doc_id in range(30)}
    docs = corpus(
        spark,
        [
            (doc_id, f"{body}\nShare this\nShare this")
            for doc_id, body in bodies.items()
        ],
    )
    deduplicated_df = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert dict(deduplicated_df.collect()) == bodies | {0: f"{bodies[0]}\nShare this"}


def test_removes_exact_duplicate_document_with_short_line(spark, tmp_path):
    text = f"{generate_random_text(random.Random(19), 30)}\nThe end."
    input_dir = write_data_dir(spark, tmp_path, [(1, text), (2, text)])
    tokens = corpus_pipeline.run(spark, input_dir).select("doc_id", "decoded_sha256")
    assert tokens.collect() == [(1, hashlib.sha256(text.encode()).hexdigest())]


def test_failed_build_resumes_after_last_completed_stage(spark, tmp_path):
    docs = [(1, "a clean text"), (2, "the answer is blue"), (3, None)]
    input_dir = write_data_dir(
        spark, tmp_path / "tables", docs, items=[(1, "answer is blue")]
    )
    output_dir = str(tmp_path / "corpus")
    (decontaminate_name, decontaminate), (tokenize_name, tokenize) = (
        corpus_pipeline.STAGES[-2:]
    )

    def fail_on_write(spark, docs, sf_dir):
        return docs.select(raise_error(lit("stopped")).cast("string").alias("text"))

    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.build(
            spark,
            input_dir,
            output_dir,
            [(decontaminate_name, decontaminate), (tokenize_name, fail_on_write)],
        )
    assert not (tmp_path / "corpus" / tokenize_name).exists()

    corpus_pipeline.build(
        spark,
        input_dir,
        output_dir,
        [(decontaminate_name, fail_on_write), (tokenize_name, tokenize)],
    )
    tokens = spark.read.parquet(f"{output_dir}/{tokenize_name}").select(
        "doc_id", "n_tokens"
    )
    assert dict(tokens.collect()) == {1: 3, 3: 0}


def test_all_stages_handle_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()
