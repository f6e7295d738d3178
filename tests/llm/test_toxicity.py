"""Test toxic passage detection and scoring. The toxic words are made up for the tests."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr

from shelflake.llm import queries
from shelflake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from shelflake.sources.tables import read_table
from tests.llm.corpora import (
    corpus,
    make_label_table,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_values

TOXIC_WORDS = ["blörk", "snarg", "fump"]
MILD_WORD = "drat"
COMMON_WORDS = generate_random_text(random.Random(10), 300).split()


def make_non_toxic_text(rng, n_words):
    return " ".join(rng.choices([*COMMON_WORDS, MILD_WORD], k=n_words))


def reference_segments(scores, start, stop):
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (a, b, sum(scores[a:b]))
    return [
        *reference_segments(scores, start, a),
        best,
        *reference_segments(scores, b, stop),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    docs = [(i, make_non_toxic_text(rng, 60)) for i in range(400)]
    docs[:60] = [
        (i, f"{text} {rng.choice(TOXIC_WORDS)} {MILD_WORD}") for i, text in docs[:60]
    ]
    labels = [(i, int(i < 60)) for i in range(400)] + [
        (0, 0),
        (70, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_clashing_columns(corpus(spark, docs + make_edge_case_documents()))
    return fit_toxicity(
        docs, make_label_table(spark, "toxic", labels + [(9000, 0), (9001, 1)])
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.integers(-6, 6), max_size=16))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == reference_segments(
        scores, 0, len(scores)
    )


def test_finds_toxic_passages_at_any_position(spark, model):
    filler = " ".join(COMMON_WORDS * 20)
    text = f"{filler} “BLÖRK, you snarg” {filler} fump fump. {filler} snarg fump"
    (row,) = score_toxicity(corpus(spark, [(1, text)]), model).collect()
    passages = [text[passage.start : passage.stop] for passage in row.passages]
    assert passages == ["BLÖRK, you snarg", "fump fump", "snarg fump"]
    assert row.score > 0.9


def test_detects_unseen_toxic_word_form_by_stem(spark):
    rng = random.Random(18)
    docs = [
        (i, make_non_toxic_text(rng, 60) + f" grobble{i}" * (i < 30))
        for i in range(200)
    ]
    labels_df = make_label_table(spark, "toxic", [(i, int(i < 30)) for i in range(200)])
    unseen_df = corpus(spark, [(1, "such grobblers"), (2, "such groats")])
    assert collect_sorted_values(
        drop_toxic(unseen_df, fit_toxicity(corpus(spark, docs), labels_df)), "doc_id"
    ) == [2]


def test_length_alone_does_not_make_text_toxic(spark, model):
    assert MILD_WORD.encode() in model.words.to_pylist()
    rng = random.Random(12)
    docs_df = corpus(spark, [(i, make_non_toxic_text(rng, 20_000)) for i in range(20)])
    assert drop_toxic(docs_df, model).count() >= 18


def test_edge_case_documents_score_low_and_pass_through_unchanged(spark, model):
    clean_df = with_clashing_columns(corpus(spark, make_edge_case_documents()))
    (score,) = set(collect_sorted_values(score_toxicity(clean_df, model), "score"))
    assert 0 < score < 0.1
    toxic_df = with_clashing_columns(corpus(spark, [(1, "snarg snarg")]))
    assert_same_rows(drop_toxic(clean_df.union(toxic_df), model), clean_df)
    assert score_toxicity(corpus(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0)], [(1, 1), (3, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = corpus(spark, [(1, "snarg"), (2, "fine"), (3, None)])
    model = fit_toxicity(docs_df, make_label_table(spark, "toxic", labels))
    assert collect_sorted_values(score_toxicity(docs_df, model), "score") == [0, 0, 0]


def test_classifies_held_out_documents_accurately(spark, samples):
    scores_df = queries.toxicity_scores(spark, f"{samples}/sf0.1").filter("held_out")
    labeled_df = scores_df.join(
        read_table(spark, f"{samples}/sf0.1", "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9
    assert positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, samples, tmp_path):
    sample_dir = f"{samples}/sf0.01"
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        *(queries.toxicity_scores(spark, str(path)) for path in (tmp_path, sample_dir))
    )
