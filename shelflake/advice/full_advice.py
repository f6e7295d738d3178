"""End-to-end product recommendations and price verdicts for shopper requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead, posexplode_outer

from shelflake.advice.requests import (
    RECOMMENDABLE,
    RECOMMENDATIONS,
    choice,
    lowest_rating,
)
from shelflake.advice.search import build_search_key, build_shortlist
from shelflake.advice.timing import price_verdict
from shelflake.lake.layout import Lake
from shelflake.operators.budget_join import best_within_budget
from shelflake.operators.running import PRECEDING_ROWS_FRAME
from shelflake.plans.offers import build_monthly_offers, product_history_window
from shelflake.sources.scratch import materialize

_OUTPUT_COLUMNS = ("category", "title", "price", "rating", "reviews", "verdict")


def advise(
    silver: DataFrame, requests: DataFrame, count: int = RECOMMENDATIONS
) -> DataFrame:
    """Return the top-rated current offers for each request's category, budget, rating and keywords.

    Null or NaN criteria, and keywords containing no words, apply no filter. ``verdict`` compares an
    offer's price with the product's price history. An unmatched request gets one row with
    ``place`` 0. Requests are never joined directly to offers: identical searches share a shortlist
    of candidates, and all budgets for a search are resolved in a single pass in price order.
    """
    criteria = requests.select("request_id", build_search_key(), "budget", "min_rating")
    offers = _get_current_offers_with_verdicts(silver).filter(RECOMMENDABLE)
    candidates = offers.select(
        "category", "title", "price", choice("category", "verdict")
    )
    matches = build_shortlist(candidates, criteria, count)

    qualifying_offers = F.filter(
        "best", lambda offer: offer["rating"] >= lowest_rating()
    )
    offer_fields = [f"offer.{name}" for name in _OUTPUT_COLUMNS]
    return (
        best_within_budget(criteria, matches, ["search"], count)
        .select(
            "request_id", posexplode_outer(qualifying_offers).alias("index", "offer")
        )
        .selectExpr("request_id", "nvl(index + 1, 0) AS place", *offer_fields)
    )


def write_advice(lake: Lake, requests: DataFrame, path: str) -> DataFrame:
    """Write recommendations from the silver table to a new Parquet directory and read them back."""
    recommendations = advise(lake.silver.read(), requests)
    recommendations.write.parquet(path)
    return lake.spark.read.schema(recommendations.schema).parquet(path)


def _get_current_offers_with_verdicts(silver: DataFrame) -> DataFrame:
    history_window = product_history_window()
    previous_min_price = F.min("price").over(
        history_window.rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    offers_with_verdicts = build_monthly_offers(silver).withColumns(
        {
            "verdict": price_verdict(col("price"), previous_min_price),
            "is_last": isnull(lead("scrape_month").over(history_window)),
        }
    )
    latest_offers = materialize(offers_with_verdicts.filter("is_last"))
    latest_month = latest_offers.agg(F.max("scrape_month")).scalar()
    return latest_offers.filter(col("scrape_month") == latest_month)
