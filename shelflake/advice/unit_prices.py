"""Unit prices for comparing products of different sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from shelflake.functions.specs import specifications
from shelflake.operators.columns import collect_sorted_structs
from shelflake.plans.offers import OFFER_KEY, PRODUCT_KEY


def price_per_unit(offers: DataFrame) -> DataFrame:
    """Return one row per offer and unit of measure in its title, with the unit price.

    Monthly offers are grouped by product first, so each product's title is parsed only once.
    """
    products = offers.groupBy(*PRODUCT_KEY).agg(
        collect_sorted_structs("scrape_month", "price").alias("offers")
    )
    return (
        products.select(*PRODUCT_KEY, "offers", inline(specifications(col("title"))))
        .select(*PRODUCT_KEY, "unit", "amount", inline("offers"))
        .selectExpr(
            *OFFER_KEY, "unit", "amount", "try_divide(price, amount) AS price_per_unit"
        )
    )
