"""Purchase timing signals based on each product's price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, size, try_divide, when

from shelflake.operators.columns import collect_sorted_structs
from shelflake.plans.offers import PRODUCT_KEY
from shelflake.sources.scratch import materialize


def price_verdict(price: Column, previous_min_price: Column) -> Column:
    """Classify a price against the previous minimum; return ``new`` if there is no history."""
    return (
        when(previous_min_price.isNull(), "new")
        .when(price < previous_min_price, "record_low")
        .when(price == previous_min_price, "equal_low")
        .otherwise("seen_cheaper")
    )


def price_signals(offers: DataFrame) -> DataFrame:
    """Compare each offer in the latest month with all earlier offers for the same product."""
    # A product has at most one offer per calendar month, which bounds the array size.
    price_history = collect_sorted_structs("scrape_month", "price")
    products = materialize(
        offers.groupBy(*PRODUCT_KEY)
        .agg(price_history.alias("series"))
        .selectExpr(
            *PRODUCT_KEY,
            "element_at(series, -1) AS last",
            "slice(series, 1, size(series) - 1) AS past",
        )
    )
    latest_month = products.agg(F.max("last.scrape_month")).scalar()
    current_offers = products.filter(
        col("last.scrape_month") == latest_month
    ).withColumns({"price": col("last.price"), "lowest_price": array_min("past.price")})
    price = col("price")
    previous_min_price = col("lowest_price")
    min_price_offers = F.filter(
        "past", lambda offer: offer["price"] == previous_min_price
    )
    higher_priced_offers = F.filter("past", lambda offer: offer["price"] > price)
    return current_offers.select(
        *PRODUCT_KEY,
        "price",
        size("past").alias("earlier_offers"),
        "lowest_price",
        array_max("past.price").alias("highest_price"),
        array_max(min_price_offers["scrape_month"]).alias("lowest_month"),
        try_divide(size(higher_priced_offers), size("past")).alias("dearer_share"),
        price_verdict(price, previous_min_price).alias("verdict"),
    )
