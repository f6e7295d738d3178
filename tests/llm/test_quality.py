"""Test text signals against reference counts, and the cutoffs' false rejection rate bound."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import avg, col, expr

from shelflake.llm import queries
from shelflake.llm.quality import (
    choose_cutoffs,
    evaluate_quality,
    max_allowed_rejections,
)
from shelflake.llm.text_signals import compute_text_signals
from shelflake.sources.tables import read_table
from tests.llm.corpora import (
    corpus,
    make_label_table,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows


def reference_signals(doc_id, text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_signals_match_reference_and_plan_has_no_python_udfs(spark, capsys):
    rng = random.Random(15)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n"], k=size)) for size in range(120)
    ]
    texts += ["x " * 8, "x " * 9, "y " * 60_000, "a\r\na\na \na"]
    docs = [*enumerate(texts), *make_edge_case_documents()]
    signals = compute_text_signals(with_clashing_columns(corpus(spark, docs)), "doc_id")
    assert_same_rows(signals, [reference_signals(*doc) for doc in docs])
    signals.explain()
    assert not re.search("Python|InArrow", capsys.readouterr().out)


@pytest.mark.parametrize("n", [0, 1, 298, 299, 1000, 8000])
def test_max_allowed_rejections_matches_exact_binomial(spark, n):
    for risk in (Fraction(1, 100), Fraction(1, 8)):
        counts_up_to_mean = range(int(n * risk) + 1)
        probabilities = (
            math.comb(n, k) * risk**k * (1 - risk) ** (n - k) for k in counts_up_to_mean
        )
        expected = sum(cdf <= 0.05 for cdf in accumulate(map(float, probabilities))) - 1
        actual = spark.range(n, n + 1).select(
            max_allowed_rejections(col("id"), float(risk), 0.05)
        )
        assert actual.first()[0] == expected


def test_cutoffs_bound_false_rejection_rate_per_stratum_when_classes_overlap(spark):
    # Good examples are uniform on [0, 1], so a cutoff c has a false rejection rate of 1 - c.
    # Bad examples are uniform on [0.5, 1].
    examples = spark.range(0, 80_000, numPartitions=4).selectExpr(
        "id % 40 AS stratum",
        "'rule' AS rule",
        "id < 40000 AS good",
        "round(if(id < 40000, rand(1), 0.5 + rand(2) / 2), 3) AS value",
    )
    cutoffs = [row.cutoff for row in choose_cutoffs(examples, 0.1, 0.95).collect()]
    assert len(cutoffs) == 40
    assert 0.9 <= min(cutoffs) <= max(cutoffs) < 0.97


@pytest.mark.usefixtures("any_join_strategy")
def test_cutoffs_are_calibrated_per_stratum_with_enough_labels(spark):
    rng = random.Random(16)

    def make_text(with_symbols):
        return generate_random_text(rng, 30).replace(
            " ", " | " if with_symbols else " "
        )

    # Symbols indicate low quality when the language is null, but are normal in code.
    # Latin has too few labels to calibrate a cutoff.
    docs = [
        (doc_id, make_text(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(610)
    ]
    labels = [
        (doc_id, int(doc_id % 5 > 0 if doc_id < 300 else doc_id < 600))
        for doc_id in range(10, 610)
    ]
    lang = expr("CASE WHEN doc_id >= 600 THEN 'la' WHEN doc_id >= 300 THEN 'code' END")
    quality_df = evaluate_quality(
        corpus(spark, docs).withColumn("lang", lang),
        make_label_table(spark, "quality", labels),
        rules={"symbols": "n_symbols / n_words"},
    )
    rejected = quality_df.filter("NOT kept").select("doc_id", "failed_rules").collect()
    assert dict(rejected) == {doc_id: ["symbols"] for doc_id in range(0, 300, 5)}


@pytest.mark.parametrize("docs", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_only_base_rules_apply_with_sparse_and_invalid_labels(spark, docs):
    labels = make_label_table(
        spark, "quality", [(-1, 0), (-1, 1), (-2, None), (None, 1)]
    )
    quality_df = evaluate_quality(
        with_clashing_columns(corpus(spark, docs)), labels, strata=["good"]
    )
    expected = [reference_signals(*doc) for doc in docs]
    expected = [{**row, "kept": row["n_words"] >= 20} for row in expected]
    assert_same_rows(quality_df.drop("base_failed", "failed_rules"), expected)


def test_keeps_high_quality_and_filters_low_quality_sample_documents(spark, samples):
    quality_df = queries.quality_verdicts(spark, f"{samples}/sf0.1").filter(
        "NOT base_failed"
    )
    labelled_df = quality_df.join(
        read_table(spark, f"{samples}/sf0.1", "labels"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] > 0.95
    assert retention_by_label[0] < 0.7
