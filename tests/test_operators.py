"""Test the skew-resistant operators against plain joins, windows and loops."""

import math
import random
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import array, col, spark_partition_id, when
from shelflake.operators.components import connected_components
from shelflake.operators.lookup import attach, get_broadcast_threshold
from shelflake.operators.running import price_quantile, with_offset, with_price_ranks
from shelflake.operators.tiled_join import assign_tiles, join_tiles
from tests.support.compare import assert_same_rows, group_rows, collect_rows, settings
from tests.support.tables import DOUBLE, TEXT, make_df

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def make_skewed_df(spark, num_rows):
    """Build a DataFrame of ``id`` and ``key`` in which half the keys are 0 and a few are null."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 11 > 0, col("id") % 50)
    return spark.range(num_rows).withColumn("key", key)


def get_max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("any_join_strategy")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_attach_matches_plain_join(spark, how):
    skewed_df = make_skewed_df(spark, 300)
    lookup_df = spark.range(30).selectExpr("id % 25 AS key", "array(id) AS figure")
    assert_same_rows(
        attach(skewed_df, lookup_df, ["key"], "id", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_attach_distributes_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    lookup_df = spark.range(50).selectExpr("id AS key", "repeat('x', 100) AS figure")
    conf_overrides = {
        BROADCAST_THRESHOLD_KEY: "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        assert (
            get_max_partition_share(
                attach(make_skewed_df(spark, 4000), lookup_df, ["key"], "id")
            )
            < 0.4
        )


@pytest.mark.parametrize(
    ("setting", "size"), [("10MB", 10 << 20), ("512", 512), ("-1", -1)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, size):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == size


@pytest.mark.usefixtures("any_join_strategy")
def test_tiled_join_matches_plain_join_and_splits_hot_key(spark):
    left_df = make_skewed_df(spark, 200)
    right_df = make_skewed_df(spark, 120).toDF("other", "key")
    pairs = collect_rows(
        join_tiles(
            *assign_tiles(left_df, right_df, ["key"], "id", "other", 20), ["key"]
        )
    )
    assert max(map(len, group_rows(pairs, "key", "tile").values())) < 3 * 20 * 20
    actual = [
        {column: pair[column] for column in ("key", "id", "other")} for pair in pairs
    ]
    assert_same_rows(actual, left_df.join(right_df, "key"))


def test_offsets_accumulate_within_group_across_partitions(spark):
    rows = collect_rows(
        with_offset(make_skewed_df(spark, 500), ["key"], ["id"], col("id") % 7)
    )
    assert len(rows) == 500
    for group in group_rows(sorted(rows, key=lambda row: row["id"]), "key").values():
        expected = list(accumulate((row["id"] % 7 for row in group), initial=0))
        assert [row["offset"] for row in group] == expected[:-1]


def test_price_quantiles_are_exact(spark):
    rng = random.Random(2)
    prices = {
        "single": [5.0],
        "extremes": [0.0, 0.0, 1e-30, 3e38],
        "many": [float(rng.randrange(1, 400) * 25) for _ in range(1000)],
    }
    rows = [
        {"key": key, "price": price} for key, group in prices.items() for price in group
    ]
    counts_df = (
        make_df(spark, {"key": TEXT, "price": DOUBLE}, rows)
        .groupBy("key", "price")
        .count()
    )
    probabilities = [0.0, 0.25, 0.5, 1.0]
    quantiles = array(*map(price_quantile, probabilities))
    actual = dict(
        with_price_ranks(counts_df, ["key"]).groupBy("key").agg(quantiles).collect()
    )
    for key, group in prices.items():
        assert actual[key] == pytest.approx(np.quantile(group, probabilities))


@pytest.mark.usefixtures("any_join_strategy")
def test_connected_components_finds_chain_star_and_isolated_pairs(spark):
    rng = random.Random(4)
    nodes = [f"n{i}" for i in rng.sample(range(400), 400)]
    chain = nodes[:200]
    star = nodes[200:380]
    pair_nodes = nodes[380:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        ("self", "self"),
    ]
    edges_df = make_df(
        spark, {"a": TEXT, "b": TEXT}, [{"a": a, "b": b} for a, b in edges]
    )
    # Small batches simulate a graph too large for one task, which forces multiple iterations.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        labels = collect_rows(connected_components(edges_df))
    components = [
        sorted(row["node"] for row in rows)
        for rows in group_rows(labels, "component").values()
    ]
    assert sorted(components) == sorted(map(sorted, [chain, star, *pairs]))
