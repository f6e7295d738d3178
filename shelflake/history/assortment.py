"""Assortment and search rank metrics per category across crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnull,
    lag,
    lit,
    product,
    when,
)

from shelflake.functions.dates import month_index, month_start
from shelflake.functions.text import is_missing, is_full_match
from shelflake.history.price_moves import with_previous_offer
from shelflake.operators.ranking import top_k
from shelflake.operators.running import PRECEDING_ROWS_FRAME
from shelflake.plans.offers import (
    CATEGORY_MONTH_KEY,
    OFFER_KEY,
    PRODUCT_KEY,
    previous_month_value,
)

TOP_MOVERS = 10


def category_month_window() -> WindowSpec:
    """Return a window partitioned by category and ordered by scrape month."""
    return Window.partitionBy("category").orderBy("scrape_month")


def aggregate_month_transitions(offers: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate offers by category, month and each product's previously observed month.

    ``in_previous_crawl`` flags whether that was the category's latest earlier month with offers.
    The window runs over aggregated rows, so its partition size depends only on the month count.
    """
    transitions = (
        with_previous_offer(offers)
        .groupBy(*CATEGORY_MONTH_KEY, "previous_month")
        .agg(count("*").alias("products"), *aggregates)
    )
    month_window = Window.partitionBy("category").orderBy(
        month_index(col("scrape_month"))
    )
    preceding_window = month_window.rangeBetween(Window.unboundedPreceding, -1)
    previous_crawl = F.max("scrape_month").over(preceding_window)
    return transitions.withColumn(
        "in_previous_crawl", col("previous_month") == previous_crawl
    )


def churn(offers: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped products per category and month."""

    def count_products(condition: Column) -> Column:
        return F.sum(when(condition, col("products")).otherwise(0))

    monthly_counts = (
        aggregate_month_transitions(offers)
        .groupBy(*CATEGORY_MONTH_KEY)
        .agg(
            F.sum("products").alias("products"),
            count_products(isnull("previous_month")).alias("new_products"),
            count_products(col("in_previous_crawl")).alias("kept_products"),
            count_products(~col("in_previous_crawl")).alias("returned_products"),
        )
    )
    previous_count = lag("products", default=0).over(category_month_window())
    return monthly_counts.withColumn(
        "dropped_products", previous_count - col("kept_products")
    )


def survival(offers: DataFrame) -> DataFrame:
    """Estimate the share of new products still listed, by category and age in months.

    Returns the Kaplan-Meier estimate, with one row per age at which a product was delisted.
    Products in the category's first crawl have an unknown age and are excluded. Products in its
    last crawl are right-censored and count as at risk only at ages they have already exceeded.
    """
    # Both windows run over counts per month pair, so partition size depends only on month count.
    category_window = Window.partitionBy("category")
    cohorts = (
        offers.groupBy(*PRODUCT_KEY)
        .agg(F.min("scrape_month").alias("first"), F.max("scrape_month").alias("last"))
        .groupBy("category", "first", "last")
        .count()
        .withColumn("is_new", col("first") > F.min("first").over(category_window))
        .withColumn("has_left", col("last") < F.max("last").over(category_window))
    )
    age = (month_index(col("last")) - month_index(col("first")) + 1).alias(
        "months_listed"
    )
    counts_by_age = (
        cohorts.filter("is_new")
        .groupBy("category", age)
        .agg(
            F.sum("count").alias("products"),
            expr("sum(if(has_left, count, 0)) AS delisted"),
        )
    )
    older_ages = category_window.orderBy(desc("months_listed")).rowsBetween(
        *PRECEDING_ROWS_FRAME
    )
    at_risk = coalesce(F.sum("products").over(older_ages), lit(0)) + col("delisted")
    survival_rate = product(1 - col("delisted") / col("at_risk"))
    return (
        counts_by_age.select(
            "category", "months_listed", at_risk.alias("at_risk"), "delisted"
        )
        .filter("delisted > 0")
        .withColumn(
            "survival", survival_rate.over(category_window.orderBy("months_listed"))
        )
    )


def repeat_placements(bronze: DataFrame) -> DataFrame:
    """Compute the share of result positions that repeat a product, per category and month.

    The shop repeats sponsored products within a search, so this measures its ad load.
    Duplicate records share the same position and do not count as repeats.
    """
    position_counts = (
        _get_product_positions(bronze)
        .groupBy(*OFFER_KEY, "run_timestamp")
        .agg(count_distinct("position").alias("positions"))
    )
    placements = F.sum("positions")
    repeats = F.sum(col("positions") - 1)
    return position_counts.groupBy(*CATEGORY_MONTH_KEY).agg(
        placements.alias("placements"),
        repeats.alias("repeats"),
        (repeats / placements).alias("repeat_share"),
    )


def rank_movers(bronze: DataFrame, limit: int = TOP_MOVERS) -> DataFrame:
    """Return the top month-over-month gains in best search position per category and month."""
    positions = (
        _get_product_positions(bronze)
        .groupBy(*OFFER_KEY)
        .agg(F.min("position").alias("best_position"))
    )
    rank_gains = (
        positions.withColumn("previous_position", previous_month_value("best_position"))
        .withColumn("climb", col("previous_position") - col("best_position"))
        .filter("climb > 0")
    )
    return top_k(
        rank_gains, CATEGORY_MONTH_KEY, [desc("climb"), "title"], limit
    ).select(
        *CATEGORY_MONTH_KEY,
        "place",
        "title",
        "previous_position",
        "best_position",
        "climb",
    )


def _get_product_positions(bronze: DataFrame) -> DataFrame:
    """Select records with a product key and a valid ``position`` (the crawler's ``product_id``)."""
    valid_records = bronze.filter(
        ~is_missing(col("title"))
        & ~is_missing(col("category"))
        & is_full_match(col("product_id"), "[0-9]{1,9}")
    )
    return valid_records.select(
        *PRODUCT_KEY,
        month_start(col("scrape_date")).alias("scrape_month"),
        "run_timestamp",
        col("product_id").try_cast("int").alias("position"),
    )
