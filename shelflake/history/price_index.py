"""Monthly price indices per category, adjusted for changes in assortment."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, explode, inline, log, size, when

from shelflake.history.assortment import (
    category_month_window,
    aggregate_month_transitions,
)
from shelflake.operators.columns import collect_sorted_structs
from shelflake.plans.offers import CATEGORY_MONTH_KEY, PRODUCT_KEY

BASE_LEVEL = 100


def chained_index(offers: DataFrame) -> DataFrame:
    """Chain the geometric mean price changes of products matched across consecutive crawls."""
    log_change = avg(log(col("price") / col("previous_price"))).alias("log_change")
    is_matched = col("in_previous_crawl")
    monthly_links = (
        aggregate_month_transitions(offers, log_change)
        .groupBy(*CATEGORY_MONTH_KEY)
        .agg(
            F.sum(when(is_matched, col("products")).otherwise(0)).alias(
                "matched_products"
            ),
            F.sum(when(is_matched, col("log_change")).otherwise(0.0)).alias("log_link"),
        )
    )
    return monthly_links.select(
        *CATEGORY_MONTH_KEY,
        "matched_products",
        exp("log_link").alias("link"),
        (BASE_LEVEL * exp(F.sum("log_link").over(category_month_window()))).alias(
            "price_index"
        ),
    )


def fixed_effects_index(offers: DataFrame) -> DataFrame:
    """Regress log price on product and month fixed effects, and index the month effects.

    Demeaning by product removes the product effects, leaving normal equations with one unknown per
    month. Spark aggregates their terms, so only a months-by-months system per category has to be
    solved, exactly and without iteration. The index is null for months that are not connected to
    the category's first month through shared products.
    """
    product_histories = offers.groupBy(*PRODUCT_KEY).agg(
        collect_sorted_structs("scrape_month", log("price").alias("level")).alias(
            "seen"
        ),
        avg(log("price")).alias("mean_level"),
    )
    # Pre-aggregate products observed in the same months, as they add identical matrix terms.
    month_patterns = (
        product_histories.select(
            "category",
            "mean_level",
            col("seen.scrape_month").alias("months"),
            inline("seen"),
        )
        .groupBy(*CATEGORY_MONTH_KEY, "months")
        .agg(
            count("*").alias("products"),
            F.sum(col("level") - col("mean_level")).alias("deviation"),
        )
    )
    cells = (
        month_patterns.withColumn("other_month", explode("months"))
        .groupBy(*CATEGORY_MONTH_KEY, "other_month")
        .agg(
            F.sum("products").alias("products"),
            F.sum(col("products") / size("months")).alias("overlap"),
            F.sum("deviation").alias("deviation"),
        )
    )
    schema = "category string, scrape_month date, offers bigint, price_index double"
    return cells.groupBy("category").applyInPandas(_solve_month_effects, schema)


def _solve_month_effects(cells: pd.DataFrame) -> pd.DataFrame:
    months, row_indices = np.unique(
        cells["scrape_month"].to_numpy(), return_inverse=True
    )
    col_indices = np.searchsorted(months, cells["other_month"].to_numpy())
    sums = np.zeros((3, len(months), len(months)))
    sums[:, row_indices, col_indices] = (
        cells[["products", "overlap", "deviation"]].to_numpy().T
    )
    offer_counts = sums[0].diagonal()
    overlap = sums[1]
    deviation = sums[2].diagonal()

    connected = overlap[0] > 0
    while (reachable := overlap[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    free = np.flatnonzero(connected)[1:]
    effects = np.where(connected, 0.0, np.nan)
    normal_matrix = np.diag(offer_counts) - overlap
    effects[free] = np.linalg.solve(normal_matrix[np.ix_(free, free)], deviation[free])
    return pd.DataFrame(
        {
            "category": cells["category"].iloc[0],
            "scrape_month": months,
            "offers": offer_counts.astype("int64"),
            "price_index": BASE_LEVEL * np.exp(effects),
        }
    )
