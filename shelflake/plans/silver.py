"""Silver: typed listings with a title and a price.

Cleaning has two steps, so that audits can inspect the intermediate result: ``with_parsed_values``
parses the raw text, and ``to_silver`` drops invalid records and fills missing values. Neither step
needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, nanvl, when

from shelflake.functions import numbers
from shelflake.functions.stars import histogram_shares
from shelflake.functions.text import is_missing, short_name, without_marker
from shelflake.operators.columns import with_columns_evaluated_once
from shelflake.schemas import SILVER_SCHEMA, SILVER_STAR_COLUMNS

DEFAULT_IMAGE = "https://img.example.com/placeholder.png"


def with_parsed_values(records: DataFrame) -> DataFrame:
    """Add numbers parsed from the raw text as ``read_*`` columns, null where none is found."""
    price_exprs, other_exprs = _build_parse_expressions()
    return with_columns_evaluated_once(records, **price_exprs).select("*", *other_exprs)


def has_title() -> Column:
    """Return whether a record has a title. An empty string counts as a title."""
    return ~is_missing(col("title"))


def selling_price() -> Column:
    """Return the parsed price, falling back to the list price; null if neither was parsed."""
    return coalesce("read_price", "read_mrp")


def parse_valid_records(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that qualify for silver, with both raw and parsed columns."""
    return with_parsed_values(bronze.filter(has_title())).filter(
        selling_price().isNotNull()
    )


def to_silver(
    bronze: DataFrame, keep: Sequence[str] = (), default_image: str = DEFAULT_IMAGE
) -> DataFrame:
    """Clean and cast bronze rows, passing through the columns named in ``keep``.

    Missing counts become 0, and price and list price fall back to each other. A missing rating or
    star share becomes 0 only for a product without reviews. Unparseable values remain null.
    """
    return parse_valid_records(bronze).select(*keep, *_silver_columns(default_image))


@cache
def _build_parse_expressions() -> tuple[dict[str, Column], list[Column]]:
    """Build the parse expressions once per process, as every expression node costs a JVM call."""
    price_exprs = {
        "read_price": numbers.money(col("price_after_discount")),
        "read_mrp": numbers.money(col("mrp")),
    }
    other_exprs = [
        numbers.review_count(col("number_of_reviews")).alias("read_reviews"),
        numbers.bought_count(col("bought_last_month")).alias("read_bought"),
        numbers.rating_value(col("rating")).alias("read_rating"),
        histogram_shares(col("star_rating_percentage")).alias("read_stars"),
    ]
    return price_exprs, other_exprs


@cache
def _silver_columns(default_image: str) -> list[Column]:
    def zero_if_missing(raw_col: str, parsed_col: str) -> Column:
        return when(is_missing(col(raw_col)), 0).otherwise(col(parsed_col))

    reviews = zero_if_missing("number_of_reviews", "read_reviews")
    has_no_reviews = reviews == 0
    default_share = when(has_no_reviews, lit(0).cast("float"))
    null_share = lit(None).cast("float")
    is_unrated = has_no_reviews & is_missing(col("rating"))
    cleaned = {
        "number_of_reviews": reviews,
        "image_url": coalesce(without_marker(col("image_url")), lit(default_image)),
        "category": without_marker(col("category")),
        **{
            name: nanvl(coalesce(get("read_stars", index), default_share), null_share)
            for index, name in enumerate(SILVER_STAR_COLUMNS)
        },
        "bought_last_month": zero_if_missing("bought_last_month", "read_bought"),
        "rating": when(is_unrated, 0.0).otherwise(col("read_rating")),
        "price_after_discount": selling_price(),
        "mrp": coalesce("read_mrp", "read_price"),
        "product_name": short_name(col("title")),
    }
    return [
        cleaned[name].alias(name) if name in cleaned else col(name)
        for name in SILVER_SCHEMA
    ]
