"""Synthetic marketplace data with known price and demand patterns for the models to learn."""

from __future__ import annotations

import math
import random
from datetime import datetime

from tests.support.odd_rows import make_edge_case_listings
from tests.support.tables import make_listing

CATEGORY_PRICES = {"Kettle": 1500, "Television": 30000, "Earbuds": 2500}
BRAND_FACTORS = {"Zenko": 0.5, "Orvia": 1.0, "Luxon": 2.2}
FEATURES = (
    "steel",
    "compact",
    "quiet",
    "smart",
    "slim",
    "black",
    "white",
    "eco",
    "travel",
    "pro",
)
RUN_TIMESTAMPS = [
    datetime(2025 + month // 12, month % 12 + 1, 6, 10) for month in range(8, 18)
]


def make_market_listings(n_products: int = 450) -> list[dict]:
    """Generate ten monthly crawls with staggered product launches, plus edge-case records."""
    rng = random.Random(5)
    records = [
        record
        for product_no in range(n_products)
        for record in _make_product_history(rng, product_no)
    ]
    return (
        records
        + make_edge_case_listings(str(RUN_TIMESTAMPS[0]))
        + make_edge_case_listings(str(RUN_TIMESTAMPS[-1]))
    )


def _make_product_history(rng: random.Random, product_no: int) -> list[dict]:
    category = rng.choice(list(CATEGORY_PRICES))
    brand = rng.choice(list(BRAND_FACTORS))
    base_price = (
        CATEGORY_PRICES[category] * BRAND_FACTORS[brand] * rng.uniform(0.9, 1.1)
    )
    base_demand = rng.choice([100, 400, 2000])
    rating = rng.randrange(30, 50) / 10
    product = {
        "title": f"{brand} M{product_no} {category}, {', '.join(rng.sample(FEATURES, 3))}",
        "category": category,
        "rating": f"{rating} out of 5 stars",
        "number_of_reviews": str(base_demand * rng.randint(2, 4)),
        "star_rating_percentage": _make_polarized_histogram(rating),
    }
    records = []
    for run_timestamp in RUN_TIMESTAMPS[rng.choice([0, 0, 3, 7]) :]:
        price_factor = rng.choice([0.85, 1.0, 1.0, 1.15])
        units_sold = base_demand / price_factor**2 * math.exp(rng.gauss(0, 0.3))
        monthly_fields = {
            "price_after_discount": str(round(base_price * price_factor)),
            "mrp": f"₹{round(base_price * 1.4):,}",
            "bought_last_month": f"{round(units_sold)}+ bought",
        }
        if rng.random() < 0.95:
            records.append(
                make_listing(
                    **product,
                    **monthly_fields,
                    run_timestamp=str(run_timestamp),
                    arrived_at=run_timestamp,
                )
            )
    return records


def _make_polarized_histogram(rating: float) -> str:
    five_star_pct = round((rating - 1) * 25)
    return str(
        {
            5: f"{five_star_pct}%",
            4: "0%",
            3: "0%",
            2: "0%",
            1: f"{100 - five_star_pct}%",
        }
    )
