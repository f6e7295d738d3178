"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest

from shelflake.lake import catalog, full_load
from shelflake.operators.ranking import top_k
from shelflake.plans import inputs
from tests.support.compare import settings
from tests.support.tables import make_listing, make_raw_df

# The JVM interprets methods larger than this instead of JIT-compiling them.
JIT_METHOD_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_raw_to_gold_is_single_codegen_stage(spark, data_dir, plan_of):
    codegen_output = plan_of(inputs.gold(spark, data_dir), "codegen")
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)
    assert int(max_method_size) < JIT_METHOD_LIMIT_BYTES
    assert not re.search("Exchange|Python", plan_of(inputs.gold(spark, data_dir)))


def test_offers_prune_columns_and_partially_aggregate_before_single_shuffle(
    spark, data_dir, plan_of
):
    after_shuffle, before_shuffle = plan_of(inputs.offers(spark, data_dir)).split(
        "Exchange"
    )
    assert "partial_max" in before_shuffle
    assert not re.search(
        "image_url|star_rating_percentage", after_shuffle + before_shuffle
    )


@pytest.mark.parametrize("newest", [inputs.current_offers, inputs.latest_gold])
def test_latest_period_filter_is_pushed_down_to_scan(spark, data_dir, plan_of, newest):
    assert "GreaterThanOrEqual(run_timestamp" in plan_of(newest(spark, data_dir))


def test_top_k_limits_each_group_before_shuffle(spark, data_dir, plan_of):
    top_k_df = top_k(inputs.raw(spark, data_dir), ["category"], ["title"], 10)
    assert "WindowGroupLimit" in plan_of(top_k_df).split("Exchange")[1]


def test_latest_view_prunes_partitions(spark, lake, plan_of):
    full_load.append_history(lake, make_raw_df(spark, [make_listing()]))
    full_load.build_silver(lake)
    full_load.build_gold(lake)
    view_df = catalog.read_latest_view(lake)
    assert re.search(
        r"PartitionFilters: \[.*scrape_date#\d+ = Subquery", plan_of(view_df)
    )
