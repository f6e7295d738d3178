"""Tests for dashboard metrics, covering duplicates, unknown counts and bucket boundaries."""

from tests.worked.sightings import FEB, JAN, seen, shares

SALES = [
    seen("Zenko® A", price=100, bought=30, reviews=5),
    seen('"zenko B"', price=10, bought=30, reviews=9),
    seen("Orvia", price=10, bought=40),
    seen("!", price=10, bought="some"),
    seen("Orvia", 2, price=20, bought=0),
]


def test_category_kpis(ask):
    listings = [
        *[seen(price=100, mrp=100, rating=4.0, bought=10)] * 2,
        seen(price=200, mrp=300, rating=1.0, bought="some"),
        seen(price=1000, mrp=900, rating=None, reviews=0, bought=1),
        seen(category="null"),
    ]
    ask("category_kpis", listings).expect(
        "listings median_price avg_price discounted_share avg_rating units_bought",
        [(4, 150, 350, 0.25, 3, 21)],
    )


def test_top_discounts(ask):
    prices = {
        "b": (50, 100),
        "a": (50, 100),
        "small": (5, 10),
        "none": (9, 9),
        "free": (0, 9),
    }
    listings = [
        seen(title, 2, price=price, mrp=mrp) for title, (price, mrp) in prices.items()
    ]
    ask("top_discounts", [*listings, *listings, seen("old", 1, price=1)]).expect(
        "place product_name", [(1, "small"), (2, "a"), (3, "b")]
    )


def test_price_band_histogram(ask):
    result = ask(
        "price_band_histogram",
        [seen(price=price) for price in (499.5, 500, 500, 100000)],
    )
    empty_bands = [
        (start, 0, 0.75) for start in (1000, 2000, 5000, 10000, 20000, 50000)
    ]
    result.expect(
        "band_from listings cumulative_share",
        [(0, 1, 0.25), (500, 2, 0.75), *empty_bands, (1e5, 1, 1)],
    )


def test_category_star_mix(ask):
    listings = [
        seen(reviews=300, stars=shares(50, 50, 0, 0, 0)),
        seen(reviews=100, stars=shares(0, 0, 0, 0, 100)),
        seen(reviews=900, stars=shares(100, 0)),
    ]
    ask("category_star_mix", listings).expect(
        "stars estimated_reviews review_share",
        [(5, 150, 0.375), (4, 150, 0.375), (3, 0, 0), (2, 0, 0), (1, 100, 0.25)],
    )


def test_category_month_rollup(ask):
    monthly_rows = [(JAN, 4, 4, 3700), (FEB, 1, 1, 0)]
    expected = [
        (grain, *row) for grain in ("category_month", "month") for row in monthly_rows
    ]
    expected += [(grain, None, 5, 4, 3700) for grain in ("category", "all")]
    ask("category_month_rollup", SALES).expect(
        "grain scrape_month offers titles revenue", expected
    )


def test_best_sellers(ask):
    ask("best_sellers", SALES).expect(
        "place title bought_share",
        [(1, "Orvia", 0.4), (2, '"zenko B"', 0.3), (3, "Zenko® A", 0.3)],
    )


def test_brand_share(ask):
    ask("brand_share", SALES).expect(
        "brand product_share bought_share",
        [("zenko", 0.5, 0.6), ("orvia", 0.25, 0.4), ("", 0.25, 0), ("orvia", 1, None)],
    )


def test_discount_sales_correlation(ask):
    points = {
        "rising": [(100, 1), (50, 100)],
        "flat": [(90, 1), (50, 1)],
        "one": [(5, 1), (5, 9)],
    }
    listings = [
        seen(f"p{i}", category=category, price=price, mrp=100, bought=units_sold)
        for category, pairs in points.items()
        for i, (price, units_sold) in enumerate([*pairs, (101, 5), (10, 0)])
    ]
    ask("discount_sales_correlation", listings).expect(
        "category offers correlation slope intercept",
        [
            ("rising", 2, 1, 9.2103, 0),
            ("flat", 2, None, 0, 0),
            ("one", 2, None, None, None),
        ],
    )


def test_price_outliers(ask):
    prices = [19, 20, 100, 110, 120, 130, 200, 1000, 1001]
    ask("price_outliers", [seen(f"p{price}", price=price) for price in prices]).expect(
        "price q1 q3 side", [(19, 100, 200, "low"), (1001, 100, 200, "high")]
    )
