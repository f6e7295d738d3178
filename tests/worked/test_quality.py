"""Tests for profiling, audits and validation: sentinels vs. nulls, duplicates and boundaries."""

from datetime import date, datetime

from tests.support.tables import make_csv_text, make_listing
from tests.worked.sightings import landed, seen, shares

RECORDS = [
    *[seen("a", product_id=" 1 ", price=10)] * 2,
    seen(
        "",
        product_id="4.",
        price=5,
        category="null",
        run_timestamp="2025-01-06 18:00:00",
    ),
    seen("null", 2, product_id="1,332", price=None, mrp=None),
    seen("NULL", 2, product_id=None, price="soon", mrp="null"),
    seen(None, run_timestamp="2025-02-30 10:00:00", source_file="other.csv"),
]


def test_bronze_rows_by_date(ask):
    ask("bronze_rows_by_date", RECORDS).expect(
        "scrape_date row_count runs total_rows",
        [("2025-01-06", 3, 2, 5), ("2025-02-06", 2, 1, 5)],
    )


def test_bronze_summary_stats(ask):
    ask("bronze_summary_stats", RECORDS).expect(
        "value_count numeric_count mean stddev min_value max_value",
        [(4, 3, 2, 1.7321, " 1 ", "4.")],
        column_name="product_id",
    )


def test_null_profile_by_layer(ask):
    result = ask("null_profile_by_layer", RECORDS)
    columns = "layer row_count null_count string_null_count"
    result.expect(
        columns, [("bronze", 5, 0, 1), ("silver", 3, 0, 0)], column_name="title"
    )
    result.expect(
        columns, [("bronze", 5, 0, 1), ("silver", 3, 1, 0)], column_name="category"
    )


def test_gold_preview(ask):
    listings = [
        seen("a", 1),
        *[seen("b", 2)] * 2,
        seen("Z", 2),
        seen("b", 2, bought="some"),
    ]
    ask(
        "gold_preview", [*listings, seen("b", 2, bought=400), seen("b", 2, bought=1)]
    ).expect(
        "product_name last_month_sales",
        [("Z", 300), ("b", 1), ("b", 300), ("b", 300), ("b", 400)],
    )


def test_rejected_listings(ask):
    ask("rejected_listings", RECORDS).expect(
        "title reason",
        [(None, "bad_timestamp"), ("null", "missing_title"), ("NULL", "missing_price")],
    )


def test_layer_reconciliation(ask):
    ask("layer_reconciliation", RECORDS).expect(
        "raw_rows bronze_rows gold_rows loss_share price_total",
        [(5, 5, 3, 0.4, 25), (1, 0, 0, 1, 0)],
    )


def test_layer_backlog(ask):
    watermarks = [{"layer": "silver", "last_date": date(2025, 1, 6)}]
    ask("layer_backlog", RECORDS, layer_marks=watermarks).expect(
        "layer pending_rows has_work next_mark",
        [("silver", 2, True, "2025-01-06"), ("gold", 3, True, "2025-01-06")],
    )


def test_catalog_listing(ask):
    ask("catalog_listing", [*RECORDS, seen("a", 3)]).expect(
        "object_name object_kind is_partition row_count",
        [
            ("products_silver", "table", True, 4),
            ("products_gold", "table", True, 4),
            ("products_gold_latest", "view", False, 1),
        ],
        column_name="scrape_date",
    )


def test_gold_validation(ask):
    valid_listings = [
        seen(price=9, mrp=9, rating=5, stars=shares(100, n, 0, 0, 0)) for n in (0, 3)
    ]
    invalid_listings = [
        seen(price=0),
        seen(price=10, mrp=9, rating=5.1),
        seen(stars=shares(104, 0, 0, 0, 0)),
        seen(stars=shares(96, 0, 0, 0, 0), category=None),
        seen(stars=shares(50, 50)),
    ]
    single_failure_rules = "price_positive price_within_mrp rating_range star_range stars_together required_values"
    ask("gold_validation", valid_listings + invalid_listings).expect(
        "rule_name failed_rows",
        [("star_sum", 2), *((rule, 1) for rule in single_failure_rules.split())],
    )


def test_imputation_audit(ask):
    listings = [
        seen(
            price="soon",
            reviews="null",
            rating=None,
            stars=shares(100),
            image_url="null",
        ),
        seen(mrp=None, rating=None, stars=None, bought=None),
        seen(mrp="null", reviews=0, bought=0, image_url=""),
    ]
    result = ask("imputation_audit", listings)
    result.expect("price_from_mrp mrp_from_price reviews_defaulted", [(1, 2, 1)])
    result.expect(
        "bought_defaulted image_defaulted rating_defaulted stars_defaulted", [(1,) * 4]
    )


def test_star_rating_mismatches(ask):
    listings = [
        seen(rating=rating, stars=shares(0, 100, 0, 0, 0)) for rating in (3.4, 3.5, 4.5)
    ]
    listings.append(seen(rating=1, stars=shares(96, 0, 0, 0, 0)))
    ask("star_rating_mismatches", listings).expect(
        "rating histogram_rating", [(3.4, 4)]
    )


def test_unparsed_value_shapes(ask):
    listings = [
        seen(reviews="7 ratings"),
        seen(None, 3, reviews="12 ratings"),
        seen(mrp="null"),
    ]
    ask("unparsed_value_shapes", listings).expect(
        "shape value_count example last_date",
        [("9 ratings", 2, "12 ratings", "2025-03-06")],
    )


def test_parser_disagreements(ask):
    listings = [
        *[seen(bought="1k+")] * 2,
        seen(rating="4.25 stars", mrp="$5"),
        seen(mrp="soon"),
    ]
    ask("parser_disagreements", listings).expect(
        "raw_text silver_value legacy_value row_count",
        [("1k+", 1, 1000, 2), ("4.25 stars", 4.3, 4.25, 1), ("$5", 5, None, 1)],
    )


def test_extraction_breakage(ask):
    listings = [seen(source_file="whole", mrp="", rating="")]
    listings += [
        seen(
            source_file="torn", mrp=None if i < 3 else 9, rating="null" if i < 4 else 4
        )
        for i in range(10)
    ]
    ask("extraction_breakage", listings).expect(
        "source_file column_name missing_share", [("torn", "rating", 0.4)], broken=True
    )


def test_late_arrival_audit(ask):
    def make_arrival(source_file, month, day, hour=0):
        return seen(
            month=month,
            source_file=source_file,
            arrived_at=datetime(2025, 2, day, hour),
        )

    listings = [make_arrival("feb", 2, 6), make_arrival("jan", 1, 6, 23)]
    listings += [make_arrival("feb", 2, 7), *[make_arrival("late", 1, 7)] * 2]
    ask("late_arrival_audit", listings).expect(
        "source_file days_behind missed_rows redelivered",
        [("feb", 0, 1, True), ("late", 31, 2, False)],
    )


def test_landing_ledger_diff(ask):
    files = [landed("a.csv", "₹"), landed("B.csv"), landed("c.csv"), landed("d.CSV")]
    ledger = [{"file_path": "data/c.csv"}, {"file_path": "data/d.CSV"}]
    ask("landing_ledger_diff", landing_files=files, ingest_ledger=ledger).expect(
        "status size_bytes load_order",
        [("new", 3, 2), ("new", 0, 1), ("loaded", 0, None), ("gone", None, None)],
    )


def test_landing_file_audit(ask):
    csv_text = make_csv_text([seen("two\nlines")]) + "\nshort,record\n"
    files = [
        landed("a.csv", csv_text, day=2),
        landed("b.csv", csv_text),
        landed("old/c.csv", csv_text),
    ]
    files += [landed("d.csv", "﻿\n"), landed("e.csv", "Title\n")]
    expected_skipped = [
        (status, None, None, None, None)
        for status in ("ignored", "empty", "bad_header")
    ]
    ask("landing_file_audit", landing_files=files).expect(
        "status records ragged_records loadable_records copy_of",
        [("ok", 2, 1, 1, "data/b.csv"), ("ok", 2, 1, 1, None), *expected_skipped],
    )


def test_csv_type_inference(ask):
    csv_text = 'a,b,c,d,e\n -1 ,1e3,9223372036854775808,"1,332",null\n+2,.9\n'
    ask("csv_type_inference", landing_files=[landed("a.csv", csv_text)]).expect(
        "inferred_type column_no missing_count",
        [
            ("bigint", 1, 0),
            ("double", 2, 0),
            ("double", 3, 1),
            ("string", 4, 1),
            ("empty", 5, 2),
        ],
    )


def test_crawl_frontier(ask):
    categories = [{"category": "Pots & Pans"}] * 2
    search_url = "https://shop.example/s?k=Pots & Pans"
    ask("crawl_frontier", crawl_categories=categories).expect(
        "page_no url",
        [
            (1, search_url),
            *((page, f"{search_url}&page={page}") for page in range(2, 20)),
        ],
    )


def test_legacy_history_union(ask):
    # The mis-encoded rupee signs (mojibake) are synthetic test data.
    legacy_rows = [make_listing(export_file="old.csv", title="â‚¹", mrp="â‚¹5")] * 2
    ask("legacy_history_union", [seen(mrp="â‚¹9")], legacy_listings=legacy_rows).expect(
        "origin title mrp category",
        [("crawl", "a", "₹9", "Kettle"), *[("legacy", "â‚¹", "₹5", None)] * 2],
    )
