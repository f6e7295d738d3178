"""Tests for product history with late-arriving and replayed data, and the fitted price index."""

import math
import random
from datetime import date

import numpy as np
import pytest

from shelflake.history import assortment, demand, price_index
from shelflake.history.price_versions import PriceHistory
from shelflake.history.product_catalog import ProductCatalog
from shelflake.sources.files import Folder
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.stops import stopped_at
from tests.support.tables import (
    OFFER_SCHEMA,
    make_df,
    make_listing,
    offer,
    make_silver_df,
)


def month(month_no):
    return date(2025, month_no, 1)


def make_monthly_listings_df(spark, prices_by_month):
    """Build silver listings for one product from a mapping of month numbers to prices."""
    records = [
        make_listing(
            run_timestamp=f"2025-{month_no:02}-06 10:00:00",
            price_after_discount=str(price),
        )
        for month_no, price in prices_by_month.items()
    ]
    return make_silver_df(spark, records)


def collect_versions(history):
    versions = history.read().orderBy("version_no").collect()
    return [(row.price, row.valid_from, row.valid_to, row.offers) for row in versions]


def test_late_listing_only_updates_first_seen(spark, tmp_path):
    catalog = ProductCatalog(spark, str(tmp_path))
    catalog.merge(make_monthly_listings_df(spark, {3: 900}))
    with stopped_at(Folder, "create_marker"):
        catalog.merge(make_monthly_listings_df(spark, {1: 500}))
    assert catalog.read().first().first_seen == date(2025, 3, 6)

    for _ in range(2):
        catalog.merge(make_monthly_listings_df(spark, {1: 500}))
    (entry,) = catalog.read().collect()
    assert (entry.first_seen.month, entry.last_seen.month, entry.price) == (1, 3, 900)


def test_late_listings_split_and_merge_price_versions(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))
    history.merge(make_monthly_listings_df(spark, {1: 500, 3: 500}))
    assert collect_versions(history) == [(500, month(1), None, 2)]

    with stopped_at(Folder, "create_marker", call=2):
        history.merge(make_monthly_listings_df(spark, {2: 700}))
    history.merge(make_monthly_listings_df(spark, {2: 700}))
    assert collect_versions(history) == [
        (500, month(1), month(2), 1),
        (700, month(2), month(3), 1),
        (500, month(3), None, 1),
    ]

    history.merge(make_monthly_listings_df(spark, {2: 500}))
    assert collect_versions(history) == [(500, month(1), None, 3)]


def test_fixed_effects_index_matches_dummy_variable_regression(spark):
    rng = random.Random(6)
    observations = [
        (product, month_no)
        for product in range(30)
        for month_no in rng.sample(range(1, 7), 3)
    ]
    prices = [
        float(rng.randrange(100, 200) * (product + 1)) for product, _ in observations
    ]
    offers = [
        offer(f"p{product}", scrape_month=month(month_no), price=price)
        for (product, month_no), price in zip(observations, prices)
    ]
    disconnected_offers = [
        offer("island", scrape_month=month(month_no)) for month_no in (8, 9)
    ]
    singleton_offer = offer("", category="", scrape_month=month(4))

    dummies = np.zeros((len(observations), 30 + 7))
    for row, (product, month_no) in enumerate(observations):
        dummies[row, [product, 30 + month_no]] = 1
    effects = np.linalg.lstsq(dummies, np.log(prices))[0][30:]
    expected = {
        ("Kettle", month(n)): 100 * math.exp(effects[n] - effects[1])
        for n in range(1, 7)
    }
    expected |= {
        ("Kettle", month(8)): None,
        ("Kettle", month(9)): None,
        ("", month(4)): 100,
    }

    offers_df = make_df(
        spark, OFFER_SCHEMA, [*offers, *disconnected_offers, singleton_offer]
    )
    index_rows = price_index.fixed_effects_index(offers_df).collect()
    actual = {(row.category, row.scrape_month): row.price_index for row in index_rows}
    assert actual == pytest.approx(expected)
    assert sum(row.offers for row in index_rows) == len(offers) + 3


def test_survival_accounts_for_censored_products(spark):
    lifespans = {
        "founder": (1, 5),
        "brief": (2, 2),
        "longer": (2, 3),
        "lasting": (2, 5),
        "new": (5, 5),
    }
    offers = [
        offer(title, scrape_month=month(n))
        for title in lifespans
        for n in set(lifespans[title])
    ]
    survival_df = assortment.survival(make_df(spark, OFFER_SCHEMA, offers)).drop(
        "category"
    )
    expected = [
        {"months_listed": 1, "at_risk": 3, "delisted": 1, "survival": 2 / 3},
        {"months_listed": 2, "at_risk": 2, "delisted": 1, "survival": 1 / 3},
    ]
    assert_same_rows(survival_df, expected)


def test_elasticity_ignores_missing_counts_and_price_outliers(spark):
    observations = [
        (100.0, 1600),
        (200.0, 400),
        (150.0, 0),
        (400.0, 100),
        (400_000.0, 100),
    ]
    offers = [
        offer("p", scrape_month=month(month_no), price=price, bought=bought)
        for month_no, (price, bought) in enumerate(observations, start=1)
    ]
    (fit,) = collect_rows(demand.price_elasticity(make_df(spark, OFFER_SCHEMA, offers)))
    assert (fit["price_changes"], fit["elasticity"]) == (2, pytest.approx(-2))
