"""Month-to-month price changes. Each job uses a single window partitioned by product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from shelflake.functions.dates import month_index
from shelflake.plans.offers import OFFER_KEY, PRODUCT_KEY, product_history_window

LOOKBACK_MONTHS = 6
MIN_LOOKBACK_OFFERS = 3


def with_previous_offer(offers: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``previous_*`` columns with each product's lagged month, price and ``extra_columns``."""
    window = product_history_window()
    lagged = {
        f"previous_{name}": lag(name).over(window) for name in ("price", *extra_columns)
    }
    return offers.withColumns(
        {"previous_month": lag("scrape_month").over(window), **lagged}
    )


def changes(offers: DataFrame) -> DataFrame:
    """Return offers whose price differs from the product's previous offer, regardless of gaps."""
    return (
        with_previous_offer(offers)
        .filter("price <> previous_price")
        .selectExpr(
            *OFFER_KEY,
            "previous_month",
            "previous_price",
            "price",
            "price - previous_price AS change_amount",
            "(price - previous_price) / previous_price AS change_share",
        )
    )


def panel(offers: DataFrame) -> DataFrame:
    """Return a row per month from each product's first to last offer, forward-filling prices."""
    month = month_index(col("scrape_month"))
    missed_months = coalesce(
        lead(month).over(product_history_window()) - month - 1, lit(0)
    )
    return (
        offers.withColumn("missed_months", missed_months)
        .withColumn("months_stale", explode(sequence(lit(0), "missed_months")))
        .selectExpr(
            *PRODUCT_KEY,
            "add_months(scrape_month, months_stale) AS scrape_month",
            "price",
            "mrp",
            "months_stale = 0 AS observed",
            "months_stale",
        )
    )


def inflated_list_prices(
    offers: DataFrame,
    months: int = LOOKBACK_MONTHS,
    min_offers: int = MIN_LOOKBACK_OFFERS,
) -> DataFrame:
    """Return discounted offers whose list price is above baseline and price is not below baseline.

    The baselines are the medians of the product's offers in the preceding calendar ``months``.
    """
    month_window = Window.partitionBy(*PRODUCT_KEY).orderBy(
        month_index(col("scrape_month"))
    )
    lookback = month_window.rangeBetween(-months, -1)
    return (
        offers.withColumn(
            "lookback", collect_list(struct("price", "mrp")).over(lookback)
        )
        .filter((F.size("lookback") >= min_offers) & (col("mrp") > col("price")))
        .withColumns(
            {
                f"usual_{name}": array_median(col(f"lookback.{name}"))
                for name in ("price", "mrp")
            }
        )
        .filter("mrp > usual_mrp AND price >= usual_price")
        .selectExpr(
            *OFFER_KEY,
            "price",
            "mrp",
            "usual_price",
            "usual_mrp",
            "(mrp - price) / mrp AS advertised_discount",
            "(usual_price - price) / usual_price AS real_discount",
        )
    )


def array_median(values: Column) -> Column:
    """Return the median of a small numeric array, or null if it is empty."""
    ordered = sort_array(values)
    size = F.size(values)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2
