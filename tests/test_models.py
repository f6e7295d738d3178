"""Evaluate models on holdout data and against simple baselines."""

import math
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelflake.models import queries
from shelflake.models.categories import CategoryModel
from shelflake.models.queries import HOLDOUT_START_DATE
from shelflake.models.star_shares import ESTIMATE_COLUMNS
from shelflake.models.tiers import assign_tiers
from shelflake.plans import inputs
from shelflake.schemas import GOLD_STAR_COLUMNS
from tests.support.compare import assert_same_rows, group_rows, collect_rows
from tests.support.market import RUN_TIMESTAMPS, make_market_listings
from tests.support.tables import (
    OFFER_SCHEMA,
    make_df,
    make_listing,
    offer,
    write_inputs,
)

# The mojibake title is synthetic test data.
EXPORTED_TITLES = ["Old Television", "Old Television", "Ã©ðŸ”¥", "?", "", "null", None]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    exports = [
        make_listing(export_file="old.csv", title=title) for title in EXPORTED_TITLES
    ]
    data_dir = tmp_path_factory.mktemp("market")
    return write_inputs(
        data_dir, raw_listings=make_market_listings(), legacy_listings=exports
    )


@pytest.fixture(scope="module")
def sample(samples):
    return f"{samples}/sf0.1"


@pytest.fixture(scope="module")
def offers(spark, market):
    return collect_rows(inputs.offers(spark, market))


def write_modified_market(data_dir, since, **overrides):
    """Write the market dataset, overriding the given columns in runs at or after ``since``."""
    records = [
        (
            {**record, **overrides}
            if (record["run_timestamp"] or "") >= str(since)
            else record
        )
        for record in make_market_listings()
    ]
    return write_inputs(data_dir, raw_listings=records)


def assert_same_estimates(rows, other_df, column):
    estimates = {
        (row["category"], row["title"]): row[column] for row in collect_rows(other_df)
    }
    assert [row[column] for row in rows] == pytest.approx(
        [estimates[row["category"], row["title"]] for row in rows]
    )


def test_fair_price_model_beats_category_median_without_leakage(
    spark, market, offers, tmp_path
):
    holdout = collect_rows(queries.fair_price_model(spark, market))
    train = [row for row in offers if row["scrape_month"] < HOLDOUT_START_DATE]
    product_keys = [
        group_rows(rows, "category", "title").keys()
        for rows in (holdout, offers, train)
    ]
    assert product_keys[0] == product_keys[1] - product_keys[2]

    medians = {
        key: median(r["price"] for r in rows)
        for key, rows in group_rows(train, "category").items()
    }
    baseline_error = median(
        abs(math.log(medians[(r["category"],)] / r["price"])) for r in holdout
    )
    assert (
        median(abs(math.log(r["fair_price"] / r["price"])) for r in holdout)
        < baseline_error / 2
    )

    modified_dir = write_modified_market(
        tmp_path, HOLDOUT_START_DATE, price_after_discount="7", mrp="8"
    )
    assert_same_estimates(
        holdout, queries.fair_price_model(spark, modified_dir), "fair_price"
    )


def test_category_predictions_are_accurate_on_holdout_and_never_null(
    spark, market, offers
):
    predictions = group_rows(
        collect_rows(queries.category_from_title(spark, market)), "origin"
    )
    products = group_rows(offers, "category", "title")
    holdout = predictions[("holdout",)]
    assert (
        fmean((row["predicted_category"], row["title"]) in products for row in holdout)
        > 0.95
    )
    assert {
        row["title"]: row["predicted_category"] for row in predictions[("legacy",)]
    } == {
        "Old Television": "Television",
        "Ã©ðŸ”¥": "Kettle",
        "?": "Kettle",
    }


def test_bigrams_distinguish_similar_categories(spark):
    categories = [f"{size}Kind{i}" for i in range(30) for size in ("", "Compact ")]
    train = [
        offer(f"M{model} {category}", category=category)
        for category in categories
        for model in range(5)
    ]
    titles_df = make_df(
        spark, OFFER_SCHEMA, [offer("New Compact Kind7"), offer("M3 Kind7")]
    ).select("title")
    predictions = (
        CategoryModel(make_df(spark, OFFER_SCHEMA, train)).predict(titles_df).collect()
    )
    assert dict(predictions) == {
        "New Compact Kind7": "Compact Kind7",
        "M3 Kind7": "Kind7",
    }


def test_purchase_forecast_beats_naive_baseline_without_leakage(
    spark, market, tmp_path
):
    forecasts = collect_rows(queries.purchase_forecast(spark, market))

    def mean_squared_log_error(column):
        return fmean(
            (math.log1p(row[column]) - math.log1p(row["bought"])) ** 2
            for row in forecasts
        )

    assert len(forecasts) > 300
    assert mean_squared_log_error("predicted_bought") < 0.6 * mean_squared_log_error(
        "previous_bought"
    )
    modified_dir = write_modified_market(
        tmp_path, RUN_TIMESTAMPS[-1], bought_last_month="1"
    )
    assert_same_estimates(
        forecasts, queries.purchase_forecast(spark, modified_dir), "predicted_bought"
    )


def test_price_drop_model_ranks_actual_drops_higher_without_leakage(
    spark, market, tmp_path
):
    predictions = collect_rows(queries.price_drop_odds(spark, market))
    assert all(0 <= row["drop_chance"] <= 1 for row in predictions)
    by_label = group_rows(predictions, "dropped")
    pos_scores, neg_scores = (
        np.array([r["drop_chance"] for r in by_label[(label,)]])
        for label in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() > 0.7

    modified_dir = write_modified_market(
        tmp_path, RUN_TIMESTAMPS[-1], price_after_discount="7"
    )
    rerun_df = queries.price_drop_odds(spark, modified_dir).filter(
        "dropped IS NOT NULL"
    )
    assert_same_estimates(by_label[(True,)], rerun_df, "drop_chance")


def test_star_estimates_beat_mean_histogram(spark, market):
    estimates = {
        (row["avg_rating"], row["total_reviews"]): row
        for row in collect_rows(queries.star_histogram_estimates(spark, market))
    }
    reviewed_df = inputs.gold(spark, market).filter(
        "total_reviews > 0 AND avg_rating BETWEEN 1 AND 5"
    )
    latest_rows = [
        row
        for row in collect_rows(reviewed_df)
        if row["scrape_date"] == RUN_TIMESTAMPS[-1].date()
    ]
    complete_rows = [
        row for row in latest_rows if None not in map(row.get, GOLD_STAR_COLUMNS)
    ]
    assert (
        estimates.keys()
        == group_rows(latest_rows, "avg_rating", "total_reviews").keys()
    )
    assert sum(row["incomplete_rows"] for row in estimates.values()) == len(
        latest_rows
    ) - len(complete_rows)
    assert all(
        sum(map(row.get, ESTIMATE_COLUMNS)) == pytest.approx(100)
        for row in estimates.values()
    )

    actual = np.array(
        [[row[column] for column in GOLD_STAR_COLUMNS] for row in complete_rows]
    )
    predictions = [
        estimates[row["avg_rating"], row["total_reviews"]] for row in complete_rows
    ]
    mae = np.abs(
        actual - [[pred[column] for column in ESTIMATE_COLUMNS] for pred in predictions]
    ).mean()
    assert mae < 0.8 * np.abs(actual - actual.mean(axis=0)).mean()


def compute_unexplained_variance(spark, data_dir, segments_df):
    rows = segments_df.join(
        inputs.current_offers(spark, data_dir), ["category", "title"]
    ).collect()
    features = np.array(
        [
            [math.log(r.price), r.rating, math.log1p(r.reviews), math.log1p(r.bought)]
            for r in rows
        ]
    )
    features, labels = features / features.std(axis=0), np.array(
        [row.segment for row in rows]
    )
    assert set(labels) <= set(range(1, 9))
    inertia = sum(features[labels == label].var(axis=0).sum() for label in labels)
    return inertia / features.size


def test_segments_are_compact_and_deterministic(spark, market):
    segments_df = queries.product_segments(spark, market)
    assert_same_rows(segments_df, queries.product_segments(spark, market))
    assert compute_unexplained_variance(spark, market, segments_df) < 0.4


def test_single_offer_forms_one_segment(spark, tmp_path):
    data_dir = write_inputs(tmp_path, raw_listings=[make_listing()])
    assert [
        row.segment for row in queries.product_segments(spark, data_dir).collect()
    ] == [1]


def reference_tiers(rows):
    log_prices = sorted(math.log(row["price"]) for row in rows)
    centroids = sorted(
        {
            log_prices[math.ceil(len(log_prices) * sextile / 6) - 1]
            for sextile in (1, 3, 5)
        }
    )

    def find_nearest_centroid(log_price):
        return min(centroids, key=lambda centroid: abs(log_price - centroid))

    for _ in range(50):
        tiers = group_rows(
            [{"level": x, "centre": find_nearest_centroid(x)} for x in log_prices],
            "centre",
        )
        centroids = sorted(
            fmean(row["level"] for row in tier) for tier in tiers.values()
        )
    for row in rows:
        centroid = find_nearest_centroid(math.log(row["price"]))
        product = {column: row[column] for column in ("category", "title", "price")}
        yield {
            **product,
            "tier": centroids.index(centroid) + 1,
            "tier_price": math.exp(centroid),
        }


@pytest.mark.usefixtures("any_join_strategy")
def test_tiers_match_reference_kmeans(spark):
    prices = {
        "spread": [
            90,
            99,
            110,
            110,
            150,
            400,
            450,
            480,
            520,
            700,
            3000,
            3300,
            3_000_000,
        ],
        "two prices": [10, 10, 10, 10, 50, 50],
        "one": [0.5],
    }
    products = [
        offer(f"p{i}", category=category, price=float(price))
        for category, group in prices.items()
        for i, price in enumerate(group)
    ]
    expected = [
        row
        for group in group_rows(products, "category").values()
        for row in reference_tiers(group)
    ]
    assert_same_rows(assign_tiers(make_df(spark, OFFER_SCHEMA, products)), expected)


def test_tiers_match_reference_kmeans_on_sample(spark, sample):
    groups = group_rows(
        collect_rows(inputs.current_offers(spark, sample)), "category"
    ).values()
    expected = [row for group in groups for row in reference_tiers(group)]
    assert_same_rows(queries.price_tiers(spark, sample), expected)


def test_fair_price_model_beats_category_median_on_sample(spark, sample):
    train_df = inputs.load_monthly_prices(spark, sample).filter(
        col("scrape_month") < HOLDOUT_START_DATE
    )
    medians_df = train_df.groupBy("category").agg(F.median("price").alias("guess"))
    error_exprs = (
        f"median(abs(ln({column} / price)))" for column in ("fair_price", "guess")
    )
    holdout_df = queries.fair_price_model(spark, sample).join(medians_df, "category")
    model_error, baseline_error = holdout_df.selectExpr(*error_exprs).first()
    assert model_error < baseline_error / 2


def test_category_predictions_meet_accuracy_threshold_on_sample(spark, sample):
    products = group_rows(
        collect_rows(inputs.load_monthly_prices(spark, sample)), "category", "title"
    )
    holdout = collect_rows(
        queries.category_from_title(spark, sample).filter("origin = 'holdout'")
    )
    assert (
        fmean((row["predicted_category"], row["title"]) in products for row in holdout)
        > 0.7
    )


def test_star_estimates_beat_mean_histogram_on_sample(spark, sample):
    estimates_df = queries.star_histogram_estimates(spark, sample)
    complete_df = inputs.latest_gold(spark, sample).dropna(
        subset=list(GOLD_STAR_COLUMNS)
    )
    joined_df = complete_df.join(estimates_df, ["avg_rating", "total_reviews"])
    actual, predicted = np.hsplit(
        np.array(joined_df.select(*GOLD_STAR_COLUMNS, *ESTIMATE_COLUMNS).collect()), 2
    )
    assert (
        np.abs(actual - predicted).mean()
        < 0.8 * np.abs(actual - actual.mean(axis=0)).mean()
    )


def test_segments_are_compact_on_sample(spark, sample):
    assert (
        compute_unexplained_variance(
            spark, sample, queries.product_segments(spark, sample)
        )
        < 0.4
    )


def test_purchase_forecast_beats_naive_baseline_on_sample(spark, sample):
    columns = ("predicted_bought", "previous_bought")
    error_exprs = (
        f"sqrt(avg(pow(log1p({column}) - log1p(bought), 2)))" for column in columns
    )
    model_error, baseline_error = (
        queries.purchase_forecast(spark, sample).selectExpr(*error_exprs).first()
    )
    assert model_error < 0.9 * baseline_error


def test_price_drop_model_ranks_actual_drops_higher_on_sample(spark, sample):
    by_label = group_rows(
        collect_rows(queries.price_drop_odds(spark, sample)), "dropped"
    )
    pos_scores, neg_scores = (
        np.array([r["drop_chance"] for r in by_label[(label,)]])
        for label in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.6
