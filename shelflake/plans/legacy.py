"""Legacy single-category exports, which have no category or run timestamp column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from shelflake.functions import numbers
from shelflake.functions.stars import histogram_values
from shelflake.functions.text import repair_rupee
from shelflake.schemas import MISSING_VALUE, RAW_COLUMNS, SILVER_STAR_COLUMNS
from shelflake.sources.exports import read_csv

EXPORT_COLUMNS = tuple(
    name for name in RAW_COLUMNS if name not in ("category", "run_timestamp")
)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read export files that share one header, as strings. Missing columns are filled with null.

    The header may spell ``Number of Reviews`` with spaces or with underscores.
    """
    df = read_csv(spark, path, infer_types=False)
    source_columns = {
        name.lower().replace(" ", "_"): df[f"`{name}`"] for name in df.columns
    }
    null_string = lit(None).cast("string")
    columns = [
        source_columns.get(name, null_string).alias(name) for name in EXPORT_COLUMNS
    ]
    return df.select(col("_metadata.file_name").alias("export_file"), *columns)


def clean_exports(legacy: DataFrame) -> DataFrame:
    """Parse the exports using the legacy rules, without dropping rows or imputing prices.

    In every column, empty strings and the missing-value marker become null.
    """
    normalised = legacy.replace(["", MISSING_VALUE], None, subset=list(EXPORT_COLUMNS))
    reviews = coalesce("number_of_reviews", lit("0"))
    return normalised.withColumn(
        "stars", histogram_values(col("star_rating_percentage"))
    ).select(
        "export_file",
        "product_id",
        "title",
        numbers.review_count(reviews, "bigint").alias("number_of_reviews"),
        numbers.legacy_rating(col("rating")).alias("rating"),
        "bought_last_month",
        numbers.legacy_money(col("price_after_discount")).alias("price_after_discount"),
        numbers.legacy_money(col("mrp")).alias("mrp"),
        "image_url",
        *(
            get("stars", index).alias(name)
            for index, name in enumerate(SILVER_STAR_COLUMNS)
        ),
        numbers.legacy_bought_count(col("bought_last_month")).alias(
            "bought_last_month_numeric"
        ),
    )


def union_crawl_and_legacy(raw: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union crawl records and export records by column name, and repair rupee signs."""
    crawled = raw.select(lit("crawl").alias("origin"), "source_file", *RAW_COLUMNS)
    exported = legacy.withColumnRenamed("export_file", "source_file")
    combined = crawled.unionByName(
        exported.withColumn("origin", lit("legacy")), allowMissingColumns=True
    )
    repaired = {
        name: repair_rupee(col(name)) for name in ("price_after_discount", "mrp")
    }
    return combined.withColumns(repaired).select(crawled.columns)
