"""Corpus queries over the ``documents``, ``labels`` and ``benchmark`` tables in a directory."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from shelflake.llm import bpe
from shelflake.llm.corpus import store
from shelflake.llm.decontamination import find_contamination
from shelflake.llm.line_dedup import drop_repeated_lines
from shelflake.llm.quality import evaluate_quality
from shelflake.llm.sharding import shard_names, write_shards
from shelflake.llm.simhash import find_near_duplicate_groups
from shelflake.llm.text_arrays import blockwise_udf
from shelflake.llm.token_table import read_token_table, write_token_table
from shelflake.llm.toxicity import THRESHOLD, fit_toxicity, is_held_out, score_toxicity
from shelflake.llm.vocabulary import get_vocabulary_path
from shelflake.sources.scratch import create_scratch_folder
from shelflake.sources.tables import read_documents, read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
NUM_SHARDS = 256


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, hashing both outputs to verify a lossless round trip."""
    ranks = bpe.read_ranks(get_vocabulary_path(RANKS_FILE))
    digests = bpe.encode(read_documents(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _hash_token_ids(lambda ids: hashlib.sha256(ids).hexdigest(), "string").alias(
            "ids_sha256"
        ),
        sha2(bpe.decode(spark, "ids", ranks), 256).alias("decoded_sha256"),
    )
    return store(digests, "round_trips")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's contaminated word count and matching benchmark items."""
    docs = read_documents(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and return each document's slot, shard and size in bytes."""
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    sharded_docs = write_shards(
        read_table(spark, data_dir, "documents"), path, shard_names(NUM_SHARDS)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return sharded_docs.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("bigint").alias("n_passages"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids to an ORC table, then read it back and summarize each document."""
    path = f"{create_scratch_folder(spark, 'token_ids')}/table"
    docs = read_table(spark, data_dir, "documents")
    write_token_table(docs, path, get_vocabulary_path(TOKENIZER_FILE), END_ID)
    checksum = _hash_token_ids(zlib.crc32, "bigint").alias("ids_crc32")
    return read_token_table(spark, path).select("doc_id", "start", "n_tokens", checksum)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping first occurrences."""
    cleaned = drop_repeated_lines(read_documents(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped_lines")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document with rules calibrated to reject at most 5% of good text per language."""
    docs = read_documents(spark, data_dir, "documents")
    results = evaluate_quality(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def _hash_token_ids(hash_fn: Callable[[bytes], object], return_type: str) -> Column:
    """Hash the ``ids`` column, serialized as little-endian unsigned 32-bit integers."""

    def hash_batch(id_lists: pa.ListArray) -> pa.Array:
        return pa.array(
            [hash_fn(ids.values.to_numpy().astype("<u4").tobytes()) for ids in id_lists]
        )

    return blockwise_udf(hash_batch, return_type)("ids")
