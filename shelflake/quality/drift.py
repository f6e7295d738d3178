"""Detect drift in the scraped pages: new text formats and fields that are no longer extracted."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from shelflake.crawl.extract import CARD_FIELDS
from shelflake.functions import numbers
from shelflake.functions.text import is_missing
from shelflake.operators.columns import (
    explode_labelled_rows,
    with_columns_evaluated_once,
)
from shelflake.sources.scratch import materialize

Parsers = Mapping[str, Callable[[Column], Column]]

SILVER_PARSERS: Parsers = {
    "number_of_reviews": numbers.review_count,
    "rating": numbers.rating_value,
    "bought_last_month": numbers.bought_count,
    "price_after_discount": numbers.money,
    "mrp": numbers.money,
}
LEGACY_PARSERS: Parsers = {
    "rating": numbers.legacy_rating,
    "bought_last_month": numbers.legacy_bought_count,
    "price_after_discount": numbers.legacy_money,
    "mrp": numbers.legacy_money,
}

# Flag a field when its missing rate in one file exceeds that of all other files by more than this.
MISSING_RATE_MARGIN = Fraction(3, 10)


def profile_unparsed_patterns(bronze: DataFrame) -> DataFrame:
    """Group values that silver cannot parse by pattern, masking each run of digits as a 9."""
    parsed = with_columns_evaluated_once(
        _count_distinct_texts(bronze, SILVER_PARSERS),
        number=_parse_raw_text(SILVER_PARSERS),
    )
    return (
        parsed.filter("number IS NULL")
        .groupBy(
            "column_name", regexp_replace("raw_text", "[0-9]+", "9").alias("shape")
        )
        .agg(
            F.sum("row_count").alias("value_count"),
            F.min("raw_text").alias("example"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def find_parser_mismatches(bronze: DataFrame) -> DataFrame:
    """Return the raw values for which the silver and legacy parsers give different results."""
    # Prices are compared before silver narrows them to 32 bits.
    parse_price = partial(numbers.money, data_type="double")
    silver_parsers = {
        **SILVER_PARSERS,
        "price_after_discount": parse_price,
        "mrp": parse_price,
    }
    value_counts = _count_distinct_texts(bronze, LEGACY_PARSERS).filter(
        "raw_text <> ''"
    )
    # Applying both parser sets in one step would generate a method too long for the JVM to compile.
    parsed = with_columns_evaluated_once(
        value_counts, silver_value=_parse_raw_text(silver_parsers)
    )
    parsed = with_columns_evaluated_once(
        parsed, legacy_value=_parse_raw_text(LEGACY_PARSERS)
    )
    return parsed.filter("NOT silver_value <=> legacy_value").select(
        "column_name", "raw_text", "silver_value", "legacy_value", "row_count"
    )


def detect_missing_rate_drift(
    raw: DataFrame, margin: Fraction = MISSING_RATE_MARGIN
) -> DataFrame:
    """Compare each file's missing rate per field with that of all other files combined."""
    missing_aggs = [count_if(is_missing(col(name))).alias(name) for name in CARD_FIELDS]
    file_stats = materialize(
        raw.groupBy("source_file").agg(count("*").alias("row_count"), *missing_aggs)
    )
    totals = struct(*(F.sum(name).alias(name) for name in ["row_count", *CARD_FIELDS]))
    missing_counts = {
        name: {"own": col(name), "other": col("overall")[name] - col(name)}
        for name in CARD_FIELDS
    }
    field_stats = file_stats.withColumn(
        "overall", file_stats.agg(totals).scalar()
    ).select(
        "source_file",
        "row_count",
        expr("overall.row_count - row_count").alias("other_rows"),
        explode_labelled_rows("column_name", missing_counts),
    )
    # Cross-multiply the rates as integers, so a difference of exactly the margin is not flagged.
    file_missing, file_rows, other_missing, other_rows = (
        col(name).cast("decimal(16, 0)")
        for name in ("own", "row_count", "other", "other_rows")
    )
    excess = file_missing * other_rows - other_missing * file_rows
    exceeds_margin = (
        excess * margin.denominator > file_rows * other_rows * margin.numerator
    )
    return field_stats.select(
        "source_file",
        "column_name",
        "row_count",
        (col("own") / col("row_count")).alias("missing_share"),
        try_divide("other", "other_rows").alias("usual_share"),
        exceeds_margin.alias("broken"),
    )


def _count_distinct_texts(bronze: DataFrame, parsers: Parsers) -> DataFrame:
    """Count rows per distinct raw value, so that heavily repeated values are parsed only once."""
    unpivoted = bronze.unpivot("scrape_date", list(parsers), "column_name", "raw_text")
    return (
        unpivoted.filter(~is_missing(col("raw_text")))
        .groupBy("column_name", "raw_text")
        .agg(
            count("*").alias("row_count"),
            F.min("scrape_date").alias("first_date"),
            F.max("scrape_date").alias("last_date"),
        )
    )


def _parse_raw_text(parsers: Parsers) -> Column:
    return coalesce(
        *(
            when(col("column_name") == name, parser(col("raw_text")).cast("double"))
            for name, parser in parsers.items()
        )
    )
