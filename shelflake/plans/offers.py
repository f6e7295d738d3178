"""Offers: one listing per product and month, the base of every product-level job.

The crawl has no product id, so a product is its category and exact title.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, lead, when

from shelflake.functions.dates import month_start

PRODUCT_KEY = ["category", "title"]
OFFER_KEY = [*PRODUCT_KEY, "scrape_month"]
CATEGORY_MONTH_KEY = ["category", "scrape_month"]

_POPULARITY_COLUMNS = ("reviews", "rating", "bought")


def select_valid_listings(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The silver rows that have a category and a price above 0, under the offers' column names."""
    return silver.filter(
        "category IS NOT NULL AND price_after_discount > 0"
    ).selectExpr(
        *keep,
        *PRODUCT_KEY,
        "trunc(scrape_date, 'month') AS scrape_month",
        "scrape_date",
        "run_timestamp",
        "double(price_after_discount) AS price",
        "double(mrp) AS mrp",
        "number_of_reviews AS reviews",
        "rating",
        "bought_last_month AS bought",
    )


def select_listing_prices(silver: DataFrame) -> DataFrame:
    """``usable_listings`` without reviews, rating and purchases, which are then never read.

    Those only break ties between listings of equal prices, so the winning prices are the same.
    """
    return select_valid_listings(silver).drop(*_POPULARITY_COLUMNS)


def deduplicate_listings(
    listings: DataFrame, keys: Sequence[str], **others: Column
) -> DataFrame:
    """Reduce each group to its preferred listing, with the aggregates in ``others`` beside it.

    The newest run wins, then the lowest price, then the highest of each other value. A null sorts
    lowest, so a known value beats an unknown one.

    This is an aggregate and not a window, so a product that is listed very often is reduced before
    the shuffle. Winners can be fed in again along with newer listings.
    """
    values = [
        name for name in ("mrp", *_POPULARITY_COLUMNS) if name in listings.columns
    ]
    winners = listings.groupBy(*keys).agg(
        expr(
            f"max(struct(run_timestamp, -price AS cheapness, {', '.join(values)})) AS winner"
        ),
        *(column.alias(name) for name, column in others.items()),
    )
    return winners.selectExpr(
        *keys,
        *others,
        "winner.run_timestamp AS run_timestamp",
        "-winner.cheapness AS price",
        *(f"winner.{name} AS {name}" for name in values),
    )


def build_monthly_offers(silver: DataFrame) -> DataFrame:
    """One offer per product and month, however often it was listed, sponsored or crawled again."""
    # The winner is from the month's newest run, so its date is the month's greatest.
    winners = deduplicate_listings(
        select_valid_listings(silver), OFFER_KEY, scrape_date=F.max("scrape_date")
    )
    return winners.drop("run_timestamp")


def build_monthly_prices(silver: DataFrame) -> DataFrame:
    """Just the price and list price of each monthly offer, which is cheaper to compute."""
    return deduplicate_listings(select_listing_prices(silver), OFFER_KEY).drop(
        "run_timestamp"
    )


def current_offers(silver: DataFrame) -> DataFrame:
    """The offers of the newest month. Older listings are dropped before the shuffle."""
    newest = (
        select_valid_listings(silver).agg(month_start(F.max("scrape_date"))).scalar()
    )
    return build_monthly_offers(silver.filter(col("scrape_date") >= newest))


def filter_rated_offers(offers: DataFrame) -> DataFrame:
    """The offers that have reviews and a rating on the shop's scale of 1 to 5."""
    return offers.filter("reviews > 0 AND rating BETWEEN 1 AND 5")


def product_history_window() -> WindowSpec:
    """One product's offers in time order. It holds at most one row per calendar month."""
    return Window.partitionBy(*PRODUCT_KEY).orderBy("scrape_month")


def previous_month_value(name: str) -> Column:
    """The product's value in the calendar month before an offer's; null if it had no offer then."""
    return _adjacent_month_value(name, -1)


def next_month_value(name: str) -> Column:
    """The product's value in the calendar month after an offer's; null if it has no offer then."""
    return _adjacent_month_value(name, 1)


def _adjacent_month_value(name: str, step: int) -> Column:
    timeline = product_history_window()
    adjacent = lead("scrape_month", step).over(timeline) == add_months(
        "scrape_month", step
    )
    return when(adjacent, lead(name, step).over(timeline))
