"""Data quality checks for rejected records, imputed values and rule violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    isnull,
    struct,
    try_divide,
    when,
)

from shelflake.functions.dates import is_run_timestamp
from shelflake.functions.stars import PLAUSIBLE_SUM_RANGE
from shelflake.functions.text import is_missing
from shelflake.operators.columns import with_columns_evaluated_once
from shelflake.plans.silver import (
    parse_valid_records,
    has_title,
    selling_price,
    with_parsed_values,
)
from shelflake.schemas import GOLD_SCHEMA, GOLD_STAR_COLUMNS, SILVER_STAR_COLUMNS, STARS

# Maximum allowed difference, in stars, between a rating and the mean of its histogram.
RATING_TOLERANCE = 0.5

_STAR_COLUMNS_SQL = ", ".join(GOLD_STAR_COLUMNS)
_STAR_SUM_SQL = " + ".join(GOLD_STAR_COLUMNS)
_PLAUSIBLE_RANGE_SQL = "BETWEEN {} AND {}".format(*PLAUSIBLE_SUM_RANGE)

# Rule name -> failure condition for a mart row. The row passes if the condition is null.
MART_RULES = {
    "price_positive": "current_price <= 0 OR mrp <= 0",
    "price_within_mrp": "current_price > mrp",
    "rating_range": "avg_rating NOT BETWEEN 0 AND 5",
    "star_range": f"least({_STAR_COLUMNS_SQL}) < 0 OR greatest({_STAR_COLUMNS_SQL}) > 100",
    "stars_together": f"({_STAR_SUM_SQL}) IS NULL AND coalesce({_STAR_COLUMNS_SQL}) IS NOT NULL",
    "star_sum": f"total_reviews > 0 AND (0D + {_STAR_SUM_SQL}) NOT {_PLAUSIBLE_RANGE_SQL}",
    "required_values": " OR ".join(
        f"{name} IS NULL" for name in GOLD_SCHEMA if name not in GOLD_STAR_COLUMNS
    ),
}


def find_rejected_records(raw: DataFrame) -> DataFrame:
    """Return the raw records excluded from silver, with the rejecting layer and the reason."""
    rejected = (
        with_parsed_values(raw)
        .withColumn("reason", _rejection_reason())
        .filter("reason IS NOT NULL")
    )
    layer = when(col("reason") == "bad_timestamp", "bronze").otherwise("silver")
    return rejected.select(layer.alias("layer"), "reason", *raw.columns)


def reconcile_files(raw: DataFrame) -> DataFrame:
    """Compute per-layer row counts and a price control total for each source file."""
    reason = col("reason")
    file_totals = (
        with_parsed_values(raw)
        .withColumn("reason", _rejection_reason())
        .groupBy("source_file")
        .agg(
            count_distinct("arrived_at").alias("deliveries"),
            count("*").alias("raw_rows"),
            count_if(~reason.eqNullSafe("bad_timestamp")).alias("bronze_rows"),
            count_if(reason.isNull()).alias("silver_rows"),
            F.sum(when(reason.isNull(), selling_price())).alias("price_total"),
        )
    )
    # The mart is a projection of silver, so their row counts are equal.
    return file_totals.selectExpr(
        "* EXCEPT (price_total)",
        "silver_rows AS gold_rows",
        "(raw_rows - silver_rows) / raw_rows AS loss_share",
        "coalesce(price_total, 0D) AS price_total",
    )


def validate_mart(mart: DataFrame) -> DataFrame:
    """Evaluate all ``MART_RULES`` in one pass and return one row per scrape date and rule."""
    failure_counts = [
        count_if(expr(condition)).alias(rule) for rule, condition in MART_RULES.items()
    ]
    daily_counts = mart.groupBy("scrape_date").agg(
        count("*").alias("checked_rows"), *failure_counts
    )
    report = daily_counts.unpivot(
        ["scrape_date", "checked_rows"], list(MART_RULES), "rule_name", "failed_rows"
    )
    return report.selectExpr(
        "scrape_date",
        "rule_name",
        "checked_rows",
        "failed_rows",
        "failed_rows = 0 AS passed",
    )


def count_imputations(bronze: DataFrame) -> DataFrame:
    """Count the silver rows with an imputed value, per field and scrape date."""
    reviews_missing = is_missing(col("number_of_reviews"))
    is_unreviewed = reviews_missing | (col("read_reviews") == 0)
    star_sum = sum(get("read_stars", index) for index in range(len(STARS)))
    imputation_flags = {
        "price_from_mrp": isnull("read_price"),
        "mrp_from_price": isnull("read_mrp"),
        "reviews_defaulted": reviews_missing,
        "bought_defaulted": is_missing(col("bought_last_month")),
        "image_defaulted": is_missing(col("image_url")),
        "rating_defaulted": is_unreviewed & is_missing(col("rating")),
        "stars_defaulted": is_unreviewed & star_sum.isNull(),
    }
    counts = [
        count_if(condition).alias(name) for name, condition in imputation_flags.items()
    ]
    return (
        parse_valid_records(bronze)
        .groupBy("scrape_date")
        .agg(count("*").alias("silver_rows"), *counts)
    )


def find_rating_mismatches(
    silver: DataFrame, tolerance: float = RATING_TOLERANCE
) -> DataFrame:
    """Find listings whose rating differs from the star histogram mean by more than ``tolerance``.

    Either the rating text was misparsed (e.g. ``3,7``) or the crawler read another card's popover.
    """
    parsed = with_columns_evaluated_once(
        silver,
        stated=struct("rating", "number_of_reviews"),
        shares=struct(*SILVER_STAR_COLUMNS),
    )
    shares = [col("shares")[name].cast("double") for name in SILVER_STAR_COLUMNS]
    histogram_rating = try_divide(
        sum(star * share for star, share in zip(STARS, shares)), sum(shares)
    )
    mismatches = parsed.filter(
        (col("stated.number_of_reviews") > 0)
        & sum(shares).between(*PLAUSIBLE_SUM_RANGE)
        & (F.round(F.abs(col("stated.rating") - histogram_rating), 6) > tolerance)
    )
    return mismatches.select(
        "category",
        "title",
        "run_timestamp",
        "stated.rating",
        histogram_rating.alias("histogram_rating"),
    ).distinct()


def _rejection_reason() -> Column:
    return (
        when(~is_run_timestamp(col("run_timestamp")), "bad_timestamp")
        .when(~has_title(), "missing_title")
        .when(selling_price().isNull(), "missing_price")
    )
