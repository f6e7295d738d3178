"""Gold: the dashboard mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelflake.schemas import GOLD_SCHEMA, GOLD_STAR_COLUMNS, SILVER_STAR_COLUMNS

# Mart column -> SQL expression over silver. The other mart columns keep their silver name.
MART_EXPRESSIONS = {
    "current_price": "price_after_discount",
    "discount_amount": "mrp - price_after_discount",
    "discount_percentage": "try_divide(mrp - price_after_discount, mrp)",
    "last_month_sales": "bought_last_month",
    "total_reviews": "number_of_reviews",
    "avg_rating": "rating",
    **{
        gold: f"`{silver}`"
        for gold, silver in zip(GOLD_STAR_COLUMNS, SILVER_STAR_COLUMNS)
    },
    "product_category": "category",
    "image": "image_url",
}


def to_gold(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename silver columns for the dashboard and add discount measures.

    ``discount_percentage`` is a fraction, null for a list price of 0. A price above the list price
    is not corrected, so both measures can be negative.
    """
    columns = [f"{MART_EXPRESSIONS.get(name, name)} AS {name}" for name in GOLD_SCHEMA]
    return silver.selectExpr(*(f"`{name}`" for name in keep), *columns)


def get_latest_snapshot(mart: DataFrame) -> DataFrame:
    """Return the rows for the latest scrape date. On a stored mart this reads one partition."""
    return mart.filter(col("scrape_date") == mart.agg(F.max("scrape_date")).scalar())
