"""Tests for product history, including months with no data for a product or an entire category."""

from tests.worked.sightings import APR, FEB, JAN, MAR, MAY, seen

CRAWLS = [
    *(
        seen("a", month, price=price)
        for month, price in {1: 100, 2: 100, 4: 400, 5: 200}.items()
    ),
    *(seen("b", month, price=price) for month, price in {1: 50, 4: 80, 5: 10}.items()),
    seen("c", 2, price=7),
]


def test_monthly_price_panel(ask):
    ask("monthly_price_panel", CRAWLS).expect(
        "scrape_month price months_stale",
        [(JAN, 50, 0), (FEB, 50, 1), (MAR, 50, 2), (APR, 80, 0), (MAY, 10, 0)],
        title="b",
    )


def test_price_changes(ask):
    ask("price_changes", CRAWLS).expect(
        "title previous_month scrape_month change_share",
        [
            ("a", FEB, APR, 3),
            ("a", APR, MAY, -0.5),
            ("b", JAN, APR, 0.6),
            ("b", APR, MAY, -0.875),
        ],
    )


def test_assortment_churn(ask):
    ask("assortment_churn", CRAWLS).expect(
        "scrape_month new_products kept_products returned_products dropped_products",
        [(JAN, 2, 0, 0, 0), (FEB, 1, 1, 0, 1), (APR, 0, 1, 1, 1), (MAY, 0, 2, 0, 0)],
    )


def test_category_price_index(ask):
    ask("category_price_index", CRAWLS).expect(
        "scrape_month matched_products link price_index",
        [(JAN, 0, 1, 100), (FEB, 1, 1, 100), (APR, 1, 4, 400), (MAY, 2, 0.25, 100)],
    )


def test_inflated_mrp_offers(ask):
    def make_history(title, month, price):
        baseline = [
            seen(title, prior_month, price=90 + 5 * prior_month, mrp=120)
            for prior_month in (1, 2, 3)
        ]
        return [*baseline, seen(title, month, price=price, mrp=200)]

    listings = (
        make_history("inflated", 7, 100)
        + make_history("too late", 8, 110)
        + make_history("real", 7, 99)
    )
    ask("inflated_mrp_offers", listings).expect(
        "title usual_price advertised_discount real_discount",
        [("inflated", 100, 0.5, 0)],
    )


def test_search_rank_movers(ask):
    placements = [
        ("a", 1, 9),
        ("a", 1, 30),
        ("a", 2, "004"),
        ("b", 1, 6),
        ("b", 2, 1),
        ("b", 3, 1),
    ]
    placements += [
        ("gap", 1, 50),
        ("gap", 3, 2),
        ("unread", 1, 8),
        ("unread", 2, "1.0"),
    ]
    listings = [
        seen(title, month, product_id=rank) for title, month, rank in placements
    ]
    ask("search_rank_movers", listings).expect(
        "scrape_month place title climb", [(FEB, 1, "a", 5), (FEB, 2, "b", 5)]
    )


def test_repeat_placements(ask):
    placements = [("a", 1), ("a", 1), ("a", 2), ("a", 4), ("b", 3)]
    listings = [seen(title, product_id=rank) for title, rank in placements]
    ask("repeat_placements", listings).expect(
        "placements repeats repeat_share", [(4, 2, 0.5)]
    )


def test_review_growth(ask):
    reviews_by_month = {1: 20, 2: None, 3: 60, 4: 119, 5: 118}
    listings = [
        seen("a", month, reviews=count) for month, count in reviews_by_month.items()
    ]
    ask("review_growth", listings).expect(
        "scrape_month reviews_per_month trend",
        [(MAR, 20, "burst"), (APR, 59, "steady"), (MAY, -1, "fell")],
    )


def test_category_overlap(ask):
    titles_by_category = {"Fan": "abc", "Kettle": "bbcde", "Lamp": "A"}
    listings = [
        seen(title, category=name)
        for name, titles in titles_by_category.items()
        for title in titles
    ]
    ask("category_overlap", listings).expect(
        "category_a category_b titles_a titles_b jaccard",
        [("Fan", "Kettle", 3, 4, 0.4)],
    )


def test_product_identity_clusters(ask):
    images = [
        ("c", "1"),
        ("b", "1"),
        ("b", "2"),
        ("a", "2"),
        ("c", ""),
        ("d", ""),
        ("a", None),
    ]
    listings = [seen(title, image_url=url) for title, url in [*images, ("d", None)]]
    ask("product_identity_clusters", listings).expect(
        "title cluster_title cluster_size",
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
    )
