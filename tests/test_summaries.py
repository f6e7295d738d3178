"""Test sketches, samples and fact sheets against exact counts over the same rows."""

import hashlib
import random
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from shelflake.advice.assistant_mart import product_facts
from shelflake.dashboard.summaries import (
    SLIDER_PERCENTILES,
    TitleSketches,
    price_percentiles,
)
from shelflake.plans.gold import to_gold
from shelflake.quality.sampling import sample_per_category
from tests.support.compare import assert_same_rows, group_rows, collect_rows
from tests.support.odd_rows import make_edge_case_listings
from tests.support.tables import (
    OFFER_SCHEMA,
    make_df,
    make_listing,
    offer,
    make_silver_df,
)


@pytest.fixture(scope="module")
def records():
    rng = random.Random(7)
    return make_edge_case_listings("2025-01-06 10:00:00") + [
        make_listing(
            title=f"Product {rng.randrange(6000)}",
            category=rng.choice(["Kettle", "Kettle", "Fan"]),
            price_after_discount=str(round(rng.lognormvariate(7, 1))),
            run_timestamp=f"2025-0{rng.randint(1, 3)}-06 10:00:00",
        )
        for _ in range(12_000)
    ]


def test_sketches_from_separate_crawls_merge_at_every_grain(spark, records, tmp_path):
    sketches = TitleSketches(spark, str(tmp_path))
    sketches.add(make_silver_df(spark, records[::2]))
    sketches.add(make_silver_df(spark, records[1::2]))

    cube = [
        {"category": category, "scrape_month": month, "title": row["title"]}
        for row in collect_rows(
            make_silver_df(spark, records).filter("category IS NOT NULL")
        )
        for category in (row["category"], None)
        for month in (row["scrape_date"].replace(day=1), None)
    ]
    groups = group_rows(cube, "category", "scrape_month")
    estimates = sketches.distinct_titles().collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        titles = [
            row["title"] for row in groups[estimate.category, estimate.scrape_month]
        ]
        assert estimate.listings == len(titles)
        assert estimate.distinct_titles == pytest.approx(len(set(titles)), rel=0.03)


def test_price_percentiles_are_observed_prices_within_rank_tolerance(spark, records):
    gold_df = to_gold(make_silver_df(spark, records)).repartition(5)
    by_category = group_rows(
        collect_rows(gold_df.filter("product_category IS NOT NULL")), "product_category"
    )
    percentiles = price_percentiles(gold_df).collect()
    assert len(percentiles) == len(by_category) * len(SLIDER_PERCENTILES)
    for row in percentiles:
        prices = sorted(
            listing["current_price"] for listing in by_category[(row.product_category,)]
        )
        rank = row.percentile * len(prices) / 100
        tolerance = len(prices) / 100 + 1
        assert row.listings == len(prices)
        assert row.price in prices
        assert bisect_left(prices, row.price) + 1 - tolerance <= rank
        assert rank <= bisect_right(prices, row.price) + tolerance


def test_audit_sample_is_unbiased_and_independent_of_order_and_partitioning(spark):
    offers = [
        offer(f"p{i}", category=f"c{category}", price=float(i))
        for category in range(50)
        for i in range(100)
    ] + [offer("", category=""), offer("🔥", category="")]
    sample = collect_rows(sample_per_category(make_df(spark, OFFER_SCHEMA, offers)))
    assert_same_rows(
        sample,
        sample_per_category(make_df(spark, OFFER_SCHEMA, offers[::-1]).repartition(3)),
    )

    by_category = group_rows(sample, "category")
    assert [row["weight"] for row in by_category.pop(("",))] == [1, 1]
    assert all(
        [row["weight"] for row in stratum] == [5] * 20
        for stratum in by_category.values()
    )
    assert 440 < sum(row["price"] < 50 for row in sample) < 560


def test_fact_sheet_includes_latest_offer_and_price_history(spark):
    listings = [
        make_listing(),
        make_listing(run_timestamp="2025-02-06 10:00:00", price_after_discount="999"),
    ]
    (facts,) = product_facts(make_silver_df(spark, listings)).collect()
    assert facts.fact_sheet == (
        "Zenko Aria KT100 1.5 L Kettle (Black). Category: Kettle. Specifications: 1.5 l. "
        "Price on 2025-02-06: ₹999. That is its lowest price so far. "
        "List price ₹1,999, so 50% off. "
        "Its price has ranged from ₹999 to ₹1,499. Rated 4.1 of 5 in 1,332 reviews. "
        "78% gave four or five stars. 13% gave one or two. "
        "Bought at least 300 times in the month before."
    )
    assert facts.fact_digest == hashlib.sha256(facts.fact_sheet.encode()).hexdigest()


def test_fact_sheet_omits_default_values(spark):
    missing_columns = (
        "number_of_reviews",
        "rating",
        "bought_last_month",
        "mrp",
        "image_url",
    )
    sparse_listing = make_listing(
        title="Plain",
        star_rating_percentage="null",
        **dict.fromkeys(missing_columns, "null"),
    )
    (facts,) = product_facts(make_silver_df(spark, [sparse_listing])).collect()
    assert (facts.rating, facts.mrp, facts.bought, facts.image_url) == (None,) * 4
    assert facts.fact_sheet == (
        "Plain. Category: Kettle. Price on 2025-01-06: ₹1,499. "
        "It has no earlier price to compare with."
    )


def test_every_product_has_one_fact_sheet_with_latest_price(spark, records):
    silver_df = make_silver_df(spark, records[:1500])
    valid_rows = collect_rows(
        silver_df.filter("category IS NOT NULL AND price_after_discount > 0")
    )
    products = group_rows(valid_rows, "category", "title")
    facts = product_facts(silver_df).collect()
    assert len(facts) == len({row.product_key for row in facts}) == len(products)
    for row in facts:
        history = products[row.category, row.title]
        last_seen = max(r["scrape_date"] for r in history)
        latest_prices = [
            r["price_after_discount"] for r in history if r["scrape_date"] == last_seen
        ]
        assert (row.last_seen, row.price) == (last_seen, min(latest_prices))
        assert row.is_current == (last_seen == date(2025, 3, 6))
