"""Tests for the bronze, silver and gold cleaning rules and monthly offer selection."""

from datetime import date

import pytest

from shelflake.plans import inputs
from shelflake.plans.bronze import to_bronze
from shelflake.plans.gold import to_gold
from shelflake.plans.offers import build_monthly_offers
from shelflake.plans.silver import to_silver
from shelflake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from tests.support.compare import collect_rows, collect_sorted_values
from tests.support.tables import make_listing, make_raw_df, make_silver_df, write_inputs


def test_layers_match_declared_schemas(spark):
    bronze_df = to_bronze(make_raw_df(spark, [make_listing()]))
    assert bronze_df.dtypes == list(BRONZE_SCHEMA.items())
    assert to_silver(bronze_df).dtypes == list(SILVER_SCHEMA.items())
    assert to_gold(to_silver(bronze_df)).dtypes == list(GOLD_SCHEMA.items())


def test_valid_record_reaches_gold(spark):
    assert collect_rows(to_gold(make_silver_df(spark, [make_listing()]))) == [
        {
            "product_name": "Zenko Aria KT100 1.5 L",
            "mrp": 1999,
            "current_price": 1499,
            "discount_amount": 500,
            "discount_percentage": 500 / 1999,
            "last_month_sales": 300,
            "total_reviews": 1332,
            "avg_rating": 4.1,
            "five_star_percentage": 55,
            "four_star_percentage": 23,
            "three_star_percentage": 9,
            "two_star_percentage": 4,
            "one_star_percentage": 9,
            "product_category": "Kettle",
            "image": "https://img.example.com/i/kettle.jpg",
            "scrape_date": date(2025, 1, 6),
        }
    ]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({"mrp": "null"}, {"mrp": 1499, "discount_amount": 0}),
        ({"price_after_discount": "See options"}, {"current_price": 1999}),
        ({"mrp": "₹0"}, {"discount_amount": -1499, "discount_percentage": None}),
        ({"bought_last_month": None}, {"last_month_sales": 0}),
        ({"rating": "null"}, {"avg_rating": None}),
        (
            {"rating": "null", "number_of_reviews": "null"},
            {"avg_rating": 0, "total_reviews": 0},
        ),
        (
            {"rating": "null", "number_of_reviews": "x"},
            {"avg_rating": None, "total_reviews": None},
        ),
        ({"rating": "none", "number_of_reviews": "0"}, {"avg_rating": None}),
        ({"star_rating_percentage": "junk"}, {"five_star_percentage": None}),
        (
            {"star_rating_percentage": "{5: 'most'}", "number_of_reviews": "0"},
            {"five_star_percentage": None, "four_star_percentage": 0},
        ),
        (
            {"title": "", "category": "null"},
            {"product_name": "", "product_category": None},
        ),
    ],
)
def test_defaults_fill_only_missing_values(spark, changes, expected):
    (row,) = collect_rows(to_gold(make_silver_df(spark, [make_listing(**changes)])))
    assert {name: row[name] for name in expected} == expected


def test_records_without_date_title_or_any_price_are_dropped(spark):
    invalid_records = [
        make_listing(run_timestamp="06/01/2025 10:00"),
        make_listing(title="null"),
        make_listing(price_after_discount="null", mrp="M.R.P.: ₹999"),
    ]
    assert make_silver_df(spark, invalid_records).isEmpty()


def test_default_image_is_configurable(spark):
    bronze_df = to_bronze(make_raw_df(spark, [make_listing(image_url="null")]))
    assert collect_sorted_values(
        to_silver(bronze_df, default_image="none.png"), "image_url"
    ) == ["none.png"]


def test_rejects_input_with_missing_raw_column(spark):
    with pytest.raises(ValueError, match="lacks the columns: mrp"):
        to_bronze(make_raw_df(spark, [make_listing()]).drop("mrp"))


def test_monthly_offers_select_latest_then_cheapest_listing(spark):
    later_run = {"run_timestamp": "2025-01-20 08:00:00"}
    records = [
        make_listing(price_after_discount="1"),
        make_listing(**later_run, price_after_discount="900"),
        make_listing(**later_run, price_after_discount="800", number_of_reviews="many"),
        make_listing(**later_run, price_after_discount="800", number_of_reviews="7"),
        make_listing(run_timestamp="2025-01-31 08:00:00", price_after_discount="0"),
    ]
    (row,) = build_monthly_offers(make_silver_df(spark, records)).collect()
    assert (row.scrape_date, row.price, row.reviews) == (date(2025, 1, 20), 800, 7)


def test_falls_back_to_previous_crawl_when_latest_has_no_valid_rows(spark, tmp_path):
    records = [
        make_listing(run_timestamp="2024-12-06 10:00:00"),
        make_listing(),
        make_listing(
            run_timestamp="2025-02-06 10:00:00", price_after_discount=None, mrp=None
        ),
    ]
    data_dir = write_inputs(tmp_path, raw_listings=records)
    for read_latest in (inputs.latest_gold, inputs.current_offers):
        assert collect_sorted_values(read_latest(spark, data_dir), "scrape_date") == [
            date(2025, 1, 6)
        ]
