"""Schemas for the raw files and the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Raw column name -> header in the crawler's CSV files, in file order.
RAW_HEADERS = {
    "title": "Title",
    "number_of_reviews": "Number_of_Reviews",
    "rating": "Rating",
    "bought_last_month": "Bought_Last_Month",
    "price_after_discount": "Price_After_Discount",
    "mrp": "MRP",
    "image_url": "Image_URL",
    "star_rating_percentage": "Star_Rating_Percentage",
    "category": "Category",
    "product_id": "Product_ID",
    "run_timestamp": "TIMESTAMP",
}
RAW_COLUMNS = tuple(RAW_HEADERS)

# Placeholder that the crawler writes for a missing field.
MISSING_VALUE = "null"

STARS = (5, 4, 3, 2, 1)
SILVER_STAR_COLUMNS = tuple(f"{star}_star_percentage" for star in STARS)
GOLD_STAR_COLUMNS = tuple(
    f"{star}_star_percentage" for star in ("five", "four", "three", "two", "one")
)

BRONZE_SCHEMA = {**dict.fromkeys(RAW_COLUMNS, "string"), "scrape_date": "date"}

# Bronze rows loaded from the landing folder also include their source file path.
LANDED_BRONZE_SCHEMA = {"file_path": "string", **BRONZE_SCHEMA}

SILVER_SCHEMA = {
    "title": "string",
    "number_of_reviews": "int",
    "image_url": "string",
    "category": "string",
    "run_timestamp": "string",
    "scrape_date": "date",
    **dict.fromkeys(SILVER_STAR_COLUMNS, "float"),
    "bought_last_month": "int",
    "rating": "double",
    "price_after_discount": "float",
    "mrp": "float",
    "product_name": "string",
}

GOLD_SCHEMA = {
    "product_name": "string",
    "mrp": "float",
    "current_price": "float",
    "discount_amount": "float",
    "discount_percentage": "double",
    "last_month_sales": "int",
    "total_reviews": "int",
    "avg_rating": "double",
    **dict.fromkeys(GOLD_STAR_COLUMNS, "float"),
    "product_category": "string",
    "image": "string",
    "scrape_date": "date",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the required columns."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"input lacks the columns: {', '.join(missing_columns)}")
