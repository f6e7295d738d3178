"""Detect toxic passages as maximal-scoring segments and use them to score documents.

* Each word is scored by its log-odds of coming from toxic rather than clean text, with a Dirichlet
  prior that shrinks toward the pooled frequencies (Monroe, Colaresi and Quinn, 2008). Words that
  are not significantly toxic are grouped by stem, which catches rare variants of an insult. If the
  stem is not toxic either, they share a single negative score with all remaining words.
* One linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999).
* In clean text of ``n`` words, ``rate * n * exp(-s)`` segments are expected to reach log-odds of
  ``s``, so the maximum follows a Gumbel distribution (Karlin and Altschul, 1990). A segment is a
  toxic passage if that E-value is small, so clean texts are not flagged just for being long.
* A document's evidence is the sum of ``-ln E`` over its passages. A logistic curve maps the
  evidence to the probability that the document is toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    col,
    count,
    crc32,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from shelflake.llm.corpus import store, sanitize_text
from shelflake.llm.text_arrays import (
    blocks,
    blockwise_udf,
    tokenize_texts,
    make_list_array,
    map_batches,
    make_struct_array,
)
from shelflake.operators.columns import with_columns_evaluated_once
from shelflake.operators.ranking import top_k
from shelflake.sources.scratch import materialize

THRESHOLD = 0.3
MAX_EXAMPLES = 100_000
MAX_VOCABULARY = 100_000
PRIOR_WORDS = 1000.0
MAX_E_VALUE = 0.05

# Minimum toxic-to-clean frequency ratio per word. With enough data, any difference is significant.
MIN_EXCESS = 2

# A stem is a word's byte prefix. It needs a higher ratio, as one text can contain many variants.
STEM_BYTES = 6
MIN_STEM_EXCESS = 10

_PASSAGE_SCHEMA = (
    "struct<start: bigint, stop: bigint, log_odds: double, e_value: double>"
)
_FINDINGS_SCHEMA = (
    f"struct<n_words: bigint, evidence: double, passages: array<{_PASSAGE_SCHEMA}>>"
)
_CURVE_STEPS = 100
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds for toxic ``words`` then ``stems``, a fallback score, and calibration parameters."""

    words: pa.Array
    stems: pa.Array
    log_odds: np.ndarray
    other_log_odds: float
    rate: float = 1.0
    max_e_value: float = math.inf
    intercept: float = -math.inf
    slope: float = 0.0

    def findings(self, text: Column | str) -> Column:
        """Return a struct column with the text's ``n_words``, ``evidence`` and ``passages``."""
        return blockwise_udf(self._scan, _FINDINGS_SCHEMA)(sanitize_text(text))

    def chance(self, evidence: Column) -> Column:
        """Return the probability that a document is toxic given its evidence."""
        return 1 / (1 + exp(-self.intercept - self.slope * log1p(evidence)))

    def _scan(self, texts: pa.Array) -> pa.Array:
        words = tokenize_texts(texts, beyond_ascii=True)
        stems = pc.binary_slice(words.values, 0, STEM_BYTES)
        stem_ids = pc.add(pc.index_in(stems, self.stems), len(self.words))
        vocab_ids = pc.coalesce(
            pc.index_in(words.values, self.words), stem_ids, -1
        ).to_numpy()
        starts, stops, scores = self._segments(vocab_ids, words.first)

        n_words = np.diff(words.first)
        neg_log_e = scores - np.log(self.rate * n_words[words.text_of(starts)])
        significant = neg_log_e >= -math.log(self.max_e_value)
        starts = starts[significant]
        stops = stops[significant]
        neg_log_e = neg_log_e[significant]
        start, stop = words.char_spans(starts, stops)
        passages = make_struct_array(
            start=start,
            stop=stop,
            log_odds=scores[significant],
            e_value=np.exp(-neg_log_e),
        )
        return make_struct_array(
            n_words=n_words,
            evidence=np.bincount(words.text_of(starts), neg_log_e, len(texts)).astype(
                float
            ),
            passages=make_list_array(np.searchsorted(starts, words.first), passages),
        )

    def _segments(
        self, vocab_ids: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start and stop word indices and the scores of each text's maximal segments."""
        toxic_positions = np.flatnonzero(vocab_ids >= 0)
        bounds = np.searchsorted(toxic_positions, word_offsets)
        segments = []
        for text_index in np.flatnonzero(np.diff(bounds)):
            positions = toxic_positions[bounds[text_index] : bounds[text_index + 1]]
            word_scores = self.log_odds[vocab_ids[positions]]
            n_nontoxic_before = (
                positions - word_offsets[text_index] - np.arange(len(positions))
            )
            totals = np.cumsum(word_scores) + self.other_log_odds * n_nontoxic_before
            steps = zip(
                positions.tolist(), (totals - word_scores).tolist(), totals.tolist()
            )
            segments += find_maximal_segments(steps)
        starts, stops, scores = np.array(segments).reshape(-1, 3).T
        return starts.astype(np.int64), stops.astype(np.int64), scores


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_vocabulary: int = MAX_VOCABULARY,
    prior_words: float = PRIOR_WORDS,
    max_e_value: float = MAX_E_VALUE,
) -> ToxicityModel:
    """Fit a model on labeled documents. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labels are used, sampled by a hash of the id. The model holds at most
    ``max_vocabulary`` words and as many stems. ``prior_words`` is the prior's total pseudocount.
    Null labels and ids are ignored. A document is toxic if any of its labels is positive. If no
    word is significantly toxic, for example when only one class is present, every text scores 0.
    """
    examples = store(
        _prepare_training_examples(docs, labels, max_examples), "toxicity_examples"
    )
    model = _fit_word_scores(examples, max_vocabulary, prior_words)
    if not len(model.log_odds):
        return model
    model = replace(_fit_extreme_values(model, examples), max_e_value=max_e_value)
    return _fit_curve(model, examples)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and toxic ``passages`` for each row of ``docs``.

    A passage has ``start:stop`` in code points, ``log_odds`` and an ``e_value``. Null and empty
    texts get the same score as any text with no passages. Only the text column affects the score.
    """
    findings = docs.select("doc_id", model.findings("text").alias("found"))
    score = model.chance(col("found.evidence"))
    return findings.select("doc_id", score.alias("score"), "found.passages")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(model.chance(model.findings("text")["evidence"]) < threshold)


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 25% holdout set used for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def find_maximal_segments(
    steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Find all maximal-scoring segments of a sequence in linear time, as ``(start, stop, score)``.

    ``steps`` holds each positive element's position and the running total before and after it. Each
    open segment links to the nearest earlier one with a lower starting total, to avoid rescanning.
    """
    open_segments: list[tuple[int, int, float, float, int]] = []
    for position, low, high in steps:
        start, predecessor = position, len(open_segments) - 1
        while predecessor >= 0:
            prev_start, _, prev_low, prev_high, prev_predecessor = open_segments[
                predecessor
            ]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del open_segments[predecessor:]
            predecessor = prev_predecessor
        open_segments.append((start, position + 1, low, high, predecessor))
    return [(start, stop, high - low) for start, stop, low, high, _ in open_segments]


def _prepare_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return _deduplicate_examples(
        labeled_docs.select(sanitize_text().alias("text"), "toxic")
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop exact and near duplicates, which would make every word of a repeated text look toxic.

    Near duplicates usually share their minimum or maximum shingle hash.
    """
    tokenized = with_columns_evaluated_once(examples, words=split("text", r"\s+"))
    starts = sequence(lit(1), greatest(size("words") - _SHINGLE_WORDS + 1, lit(1)))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice("words", start, _SHINGLE_WORDS))
    )
    hashed = with_columns_evaluated_once(tokenized, hashes=hashes).select(
        *examples.columns,
        array_min("hashes").alias("least"),
        array_max("hashes").alias("most"),
    )
    for hash_col in ("least", "most"):
        hashed = top_k(hashed, [hash_col, "toxic"], ["text"], 1)
    return hashed.select(examples.columns)


def _fit_word_scores(
    examples: DataFrame, max_vocabulary: int, prior_words: float
) -> ToxicityModel:
    count_cols = ["toxic_uses", "clean_uses", "toxic_texts", "clean_texts"]
    schema = ", ".join(["word binary", *(f"{name} double" for name in count_cols)])
    sums = [F.sum(name).alias(name) for name in count_cols]
    counts = store(
        map_batches(examples, _count_words, schema).groupBy("word").agg(*sums), "words"
    )
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    vocab_size, toxic_total, clean_total = counts.agg(count("*"), *sums[:2]).first()
    if not (toxic_total and clean_total):
        empty = pa.array([], pa.binary())
        return ToxicityModel(empty, empty, np.empty(0), 0.0)

    def compute_log_odds(toxic_freq: np.ndarray, clean_freq: np.ndarray) -> np.ndarray:
        prior = prior_words * (toxic_freq + clean_freq) / (toxic_total + clean_total)
        toxic_rate = (toxic_freq + prior) / (toxic_total + prior_words)
        return np.log(toxic_rate / ((clean_freq + prior) / (clean_total + prior_words)))

    # Test document frequency, not term frequency, so one text cannot make a word toxic by repeating
    # it. At the threshold below, less than one false positive is expected in the whole vocabulary.
    g_statistic = _likelihood_ratio(
        col("toxic_texts"), col("clean_texts"), n_toxic, n_clean
    )

    def select_toxic_terms(term_counts: DataFrame, min_ratio: float) -> DataFrame:
        expected_freq = col("clean_uses") * toxic_total / clean_total
        return materialize(
            term_counts.filter(col("toxic_uses") > min_ratio * expected_freq)
            .filter(
                col("toxic_texts") > col("clean_texts") * min_ratio * n_toxic / n_clean
            )
            .filter(g_statistic > 2 * math.log(vocab_size))
            .orderBy(g_statistic.desc(), "word")
            .limit(max_vocabulary)
        )

    toxic_words = select_toxic_terms(counts, MIN_EXCESS)
    stem = substring("word", 1, STEM_BYTES).alias("word")
    stems = (
        counts.join(broadcast(toxic_words), "word", "left_anti")
        .groupBy(stem)
        .agg(*sums)
    )
    tables = [
        toxic_words.toArrow(),
        select_toxic_terms(stems, MIN_STEM_EXCESS).toArrow(),
    ]
    toxic_freq, clean_freq = (
        np.concatenate([t[name] for t in tables]) for name in count_cols[:2]
    )
    return ToxicityModel(
        *(table["word"].combine_chunks() for table in tables),
        compute_log_odds(toxic_freq, clean_freq),
        compute_log_odds(
            toxic_total - toxic_freq.sum(), clean_total - clean_freq.sum()
        ),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            words = tokenize_texts(batch["text"][block], beyond_ascii=True)
            vocabulary, text_ids, vocab_ids, term_freq = words.counts()
            is_toxic = batch["toxic"][block].to_numpy(zero_copy_only=False)[text_ids]
            weights = {
                "toxic_uses": term_freq * is_toxic,
                "clean_uses": term_freq * ~is_toxic,
                "toxic_texts": is_toxic,
                "clean_texts": ~is_toxic,
            }
            sums = {
                name: np.bincount(vocab_ids, w).astype(float)
                for name, w in weights.items()
            }
            yield pa.record_batch({"word": vocabulary.cast(pa.binary()), **sums})


def _likelihood_ratio(
    toxic_freq: Column, clean_freq: Column, n_toxic: int, n_clean: int
) -> Column:
    """Compute a word's G statistic from its document frequencies in toxic and clean texts."""

    def log_likelihood(doc_freq: Column, n_docs: int) -> Column:
        outcome_counts = (doc_freq, n_docs - doc_freq)
        return sum(
            when(n > 0, n * log(n / n_docs)).otherwise(0) for n in outcome_counts
        )

    unpooled = log_likelihood(toxic_freq, n_toxic) + log_likelihood(clean_freq, n_clean)
    return 2 * (unpooled - log_likelihood(toxic_freq + clean_freq, n_toxic + n_clean))


def _fit_extreme_values(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Estimate ``rate`` from the clean texts' top segments, half of which reach the median score.

    A pseudocount of one segment keeps the rate above 0. It is capped at 1, its theoretical maximum.
    """
    clean = examples.filter("NOT toxic").select(model.findings("text").alias("found"))
    maxima = clean.selectExpr(
        "found.n_words", "round(array_max(found.passages.log_odds), 2) best"
    )
    n_words, n_segments, median = maxima.selectExpr(
        "sum(n_words)", "count(best)", "nvl(median(best), 0)"
    ).first()
    return replace(
        model, rate=math.exp(min(math.log((n_segments / 2 + 1) / n_words) + median, 0))
    )


def _fit_curve(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling to a histogram of the examples' log evidence using damped Newton steps."""
    log_evidence = F.round(log1p(model.findings("text")["evidence"]), 2).alias("level")
    histogram = (
        examples.select(log_evidence, "toxic")
        .groupBy("level", "toxic")
        .count()
        .collect()
    )
    bins, labels, counts = np.array(sorted(histogram), float).T
    targets = np.where(
        labels, 1 - 1 / (counts @ labels + 2), 1 / (counts @ (1 - labels) + 2)
    )
    features = np.stack([np.ones_like(bins), bins])
    coefs = np.zeros(2)
    for _ in range(_CURVE_STEPS):
        probabilities = 1 / (1 + np.exp(-coefs @ features))
        hessian = (features * counts * probabilities * (1 - probabilities)) @ features.T
        step = np.linalg.pinv(hessian) @ features @ (counts * (targets - probabilities))
        coefs += step / max(1.0, np.abs(step @ features).max())
    return replace(model, intercept=float(coefs[0]), slope=max(float(coefs[1]), 0.0))
