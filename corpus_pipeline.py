"""Pipeline stages that clean and tokenize raw documents into a training corpus.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns.
Filtering uses only ``doc_id`` and the untruncated ``text``, and every stage accepts empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct, when

from shelflake.llm import bpe
from shelflake.llm.corpus import store, materialize_if_absent
from shelflake.llm.decontamination import drop_contaminated
from shelflake.llm.line_dedup import drop_repeated_lines
from shelflake.llm.queries import RANKS_FILE
from shelflake.llm.simhash import drop_near_duplicates
from shelflake.llm.toxicity import drop_toxic, fit_toxicity, is_held_out
from shelflake.llm.vocabulary import get_vocabulary_path
from shelflake.sources.tables import read_documents, read_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Texts with no toxic passage all get the same score."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and drop documents that are left with only whitespace.

    Null and blank texts pass through unchanged, duplicate rows are collapsed to one, and
    ``n_chars`` is recomputed for modified texts.
    """
    nested = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    cleaned = drop_repeated_lines(nested)
    is_modified = col("n_dropped_lines") > 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_modified, n_chars).otherwise(columns["n_chars"])
    filtered_docs = cleaned.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and a hash of the decoded text. Null texts have no IDs."""
    encoded = bpe.encode(
        docs, bpe.read_ranks(get_vocabulary_path(RANKS_FILE)), decode_again=True
    )
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_documents(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def build(
    spark: SparkSession, sf_dir: str, output_dir: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Run the pipeline like ``run``, checkpointing each stage to ``<output_dir>/<stage name>``.

    An interrupted run resumes after the last completed stage. Input changes are not detected,
    so use a new ``output_dir`` for each corpus.
    """
    docs = read_documents(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize_if_absent(
            spark, output_dir, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
