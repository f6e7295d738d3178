"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Fixed base rules reject texts that are very short or highly repetitive. Every other rule is a
metric that is higher for worse text. Its cutoff is calibrated per stratum on a labelled holdout,
as in "Learn then Test" (Angelopoulos et al., 2021):

* The ``risk`` is divided equally among the rules.
* A cutoff is safe if an exact binomial test shows that it rejects less than its rule's share of the
  good documents. Looser cutoffs never reject more, so a rule's cutoffs form one fixed sequence of
  tests, and a Bonferroni correction over all strata and rules covers them all.
* The safe cutoff with the fewest errors on the holdout is selected.

If the holdout is a random sample, then with probability ``confidence`` no stratum loses more than
``risk`` of its good documents that pass the base rules. A stratum with too few labels to establish
this bound gets no cutoff. Only built-in Spark functions are used, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    expr,
    floor,
    inline,
    lit,
    log,
    log2,
    map_from_entries,
    sequence,
    signum,
    size,
    struct,
    try_element_at,
    when,
)

from shelflake.llm.corpus import store
from shelflake.llm.text_signals import compute_text_signals
from shelflake.operators.lookup import attach
from shelflake.operators.running import PRECEDING_ROWS_FRAME

RISK = 0.05
CONFIDENCE = 0.95

# SQL expressions over the output of ``compute_text_signals``. Metrics are evaluated only for rows
# that pass the base rules.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
RULES = {
    "symbols": "n_symbols / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repetition": "n_repeat_words / n_words",
    "long_words": "word_chars / n_words",
    "short_words": "n_words / word_chars",
}

_LEVELS_PER_DOUBLING = 32


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Mapping[str, str] = RULES,
    risk: float = RISK,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return ``doc_id``, the text signals and the filter result for each row of ``docs``.

    ``kept`` is true when ``base_failed`` is false and ``failed_rules`` is empty. ``labels`` needs
    ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels are ignored, and a document is
    good if any of its labels is good. Null and empty texts fail the base rules. Null is a valid
    stratum. Duplicate rows are each evaluated, but count once in the holdout. A metric equal to
    its cutoff passes. Other columns are ignored.
    """
    stratum = struct(lit(True).alias("_any"), *strata).alias("stratum")
    signals = store(compute_text_signals(docs, "doc_id", stratum), "signals")
    metrics = [
        struct(lit(name).alias("rule"), _quantize_measure(metric_expr).alias("value"))
        for name, metric_expr in rules.items()
    ]
    scored_docs = signals.withColumn("base_failed", expr(BASE_FAILURE_CONDITION))
    scored_docs = scored_docs.withColumn(
        "measures", when(~col("base_failed"), array(*metrics))
    )

    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("quality").cast("int") > 0).alias("good")
    )
    holdout = (
        scored_docs.filter("NOT base_failed")
        .join(doc_labels.dropna(), "doc_id")
        .distinct()
    )
    examples = holdout.select("stratum", "good", inline("measures"))
    cutoffs = choose_cutoffs(examples, risk / len(rules), confidence)
    cutoffs_by_stratum = cutoffs.groupBy("stratum").agg(
        map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
    )

    violations = F.filter(
        "measures", lambda m: m["value"] > try_element_at("cutoffs", m["rule"])
    )
    return (
        attach(
            scored_docs, cutoffs_by_stratum, ["stratum"], spread_by="doc_id", how="left"
        )
        .withColumn("failed_rules", coalesce(violations["rule"], array()))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("stratum", "measures", "cutoffs")
    )


def choose_cutoffs(
    examples: DataFrame, risk_per_rule: float, confidence: float
) -> DataFrame:
    """Select the best safe ``cutoff`` per ``stratum`` and ``rule``, if any reduces holdout errors.

    ``examples`` needs ``stratum``, ``good``, ``rule`` and ``value`` for each holdout document and
    rule, and ``value`` must have bounded cardinality. Cutoffs are midpoints of adjacent values.
    ``n_good``, ``good_rejected`` and ``bad_rejected`` report performance on the holdout.
    """
    if not (0 < risk_per_rule < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    group_keys = ["stratum", "rule"]
    counts = examples.groupBy(*group_keys, "value").agg(
        count_if("good").alias("good"), count_if(~col("good")).alias("bad")
    )
    counts = store(counts, "holdout_counts")
    tests = counts.groupBy(*group_keys).agg(F.sum("good").alias("n_good"))
    alpha = (1 - confidence) / max(1, tests.count())
    tests = tests.withColumn(
        "tolerated", max_allowed_rejections(col("n_good"), risk_per_rule, alpha)
    )

    rejected_window = (
        Window.partitionBy(*group_keys)
        .orderBy(desc("value"))
        .rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    candidates = counts.select(
        *group_keys,
        ((col("value") + F.min("value").over(rejected_window)) / 2).alias("cutoff"),
        F.sum("good").over(rejected_window).alias("good_rejected"),
        F.sum("bad").over(rejected_window).alias("bad_rejected"),
    )
    gain = (col("bad_rejected") - col("good_rejected")).alias("gain")
    return (
        candidates.join(tests, group_keys)
        .filter("good_rejected <= tolerated AND bad_rejected > good_rejected")
        .groupBy(*group_keys, "n_good")
        .agg(
            F.max(struct(gain, "cutoff", "good_rejected", "bad_rejected")).alias("best")
        )
        .select(
            *group_keys,
            "best.cutoff",
            "n_good",
            "best.good_rejected",
            "best.bad_rejected",
        )
    )


def max_allowed_rejections(n: Column, risk: float, alpha: float) -> Column:
    """Return the largest ``k`` up to the mean with P(Binomial(n, risk) <= k) <= alpha, else -1.

    The CDF is summed exactly, with each term derived from the previous one in log space.
    """

    def make_state(log_term: Column, cdf: Column, best_k: Column) -> Column:
        return struct(
            log_term.alias("log_term"), cdf.alias("total"), best_k.alias("best")
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["total"] + exp(acc["log_term"])
        ratio = (n - k) / (k + 1) * (risk / (1 - risk))
        best_k = when(cdf <= alpha, k).otherwise(acc["best"])
        return make_state(acc["log_term"] + log(ratio), cdf, best_k)

    initial_state = make_state(n * math.log1p(-risk), lit(0.0), lit(-1).cast("bigint"))
    return aggregate(sequence(lit(0), floor(n * risk)), initial_state, add_term)["best"]


def _quantize_measure(metric_expr: str) -> Column:
    """Round a metric to a fixed geometric grid to bound the number of cutoffs to test."""
    value = expr(metric_expr).cast("double")
    bucket = F.round(log2(F.abs(value)) * _LEVELS_PER_DOUBLING)
    return coalesce(signum(value) * F.pow(2, bucket / _LEVELS_PER_DOUBLING), lit(0.0))
