"""Forecast each product's purchases and price drop probability for the next month.

Features use the product's full offer history up to the current row, with no look-ahead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    expm1,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    months_between,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shelflake.history.price_moves import array_median
from shelflake.models.linear import clip, fit_logistic_regression, fit_regression
from shelflake.operators.running import PRECEDING_ROWS_FRAME
from shelflake.plans.offers import (
    OFFER_KEY,
    PRODUCT_KEY,
    next_month_value,
    previous_month_value,
    product_history_window,
)
from shelflake.sources.scratch import materialize

# Half-life of the exponentially weighted mean of a product's past demand.
HALF_LIFE_MONTHS = 6
DROP_PERCENT = 5
# Larger changes in log price are mostly scraping errors.
MAX_PRICE_CHANGE = 0.5


def forecast_purchases(
    offers: DataFrame, half_life_months: float = HALF_LIFE_MONTHS
) -> DataFrame:
    """Predict the latest month's purchases for products with counts for it and the previous month.

    Source counts are coarse and often missing, so a product's decayed average is more informative
    than its last count. A below-usual price adds further signal. The fit is on the log scale.
    """
    demand_features = {
        "previous_bought": previous_month_value("bought"),
        "usual_demand": _decayed_mean_log_demand(half_life_months),
    }
    history = materialize(_with_price_context(offers).withColumns(demand_features))
    is_current = col("scrape_month") == _get_latest_month(history)
    labelled = history.filter("bought IS NOT NULL AND previous_bought IS NOT NULL")

    previous_log_demand = log1p("previous_bought")
    features = [
        previous_log_demand,
        col("usual_demand"),
        col("over_last"),
        col("over_usual"),
        col("discount"),
    ]
    log_estimate = fit_regression(
        labelled.filter(~is_current),
        features,
        log1p("bought"),
        untrained=previous_log_demand,
    )
    predicted = expm1(greatest(log_estimate, lit(0.0))).alias("predicted_bought")
    return labelled.filter(is_current).select(
        *PRODUCT_KEY, "previous_bought", "bought", predicted
    )


def predict_price_drop_probabilities(
    offers: DataFrame, drop_percent: int = DROP_PERCENT
) -> DataFrame:
    """Predict the probability of a next-month price drop for offers in the last two months.

    ``dropped`` is the observed outcome, where known. The latest month is excluded from training, so
    the month before it is an out-of-sample test. Prices tend to revert to their usual level, and
    the features measure how far above that level each price is.
    """
    dropped = next_month_value("price") * 100 <= col("price") * (100 - drop_percent)
    history = materialize(_with_price_context(offers).withColumn("dropped", dropped))
    is_recent = add_months("scrape_month", 1) >= _get_latest_month(history)

    price_changes = [col("over_last"), col("over_usual")]
    price_increases = [greatest(change, lit(0.0)) for change in price_changes]
    features = [
        *price_changes,
        *price_increases,
        col("over_lowest"),
        col("discount"),
        col("discount") == 0,
        col("is_first"),
    ]
    probability = fit_logistic_regression(
        history.filter(~is_recent & isnotnull("dropped")), features, col("dropped")
    )
    return history.filter(is_recent).select(
        *OFFER_KEY, "price", "dropped", probability.alias("drop_chance")
    )


def _with_price_context(offers: DataFrame) -> DataFrame:
    """Add features comparing each offer's price to its list price and the product's past prices."""
    price_history = collect_list("price").over(_earlier_offers_window())
    price = col("price")
    past_prices = col("past_prices")
    reference_prices = {
        "over_last": try_element_at(past_prices, lit(-1)),
        "over_usual": array_median(past_prices),
        "over_lowest": array_min(past_prices),
    }
    features = {
        name: clip(log(price / reference_price), -MAX_PRICE_CHANGE, MAX_PRICE_CHANGE)
        for name, reference_price in reference_prices.items()
    }
    features["discount"] = clip(1 - try_divide(price, col("mrp")), 0.0, 1.0)
    features["is_first"] = size(past_prices) == 0
    return (
        offers.withColumn("past_prices", price_history)
        .withColumns(features)
        .drop("past_prices")
    )


def _decayed_mean_log_demand(half_life_months: float) -> Column:
    """Return the exponentially weighted mean of all earlier log purchase counts."""
    observation = when(isnotnull("bought"), struct("scrape_month", "bought"))
    history = collect_list(observation).over(_earlier_offers_window())
    latest_month = array_max(history)["scrape_month"]

    def accumulate(acc: Column, offer: Column) -> Column:
        weight = F.pow(
            0.5, months_between(latest_month, offer["scrape_month"]) / half_life_months
        )
        return array(acc[0] + weight * log1p(offer["bought"]), acc[1] + weight)

    return aggregate(
        history, lit([0.0, 0.0]), accumulate, lambda acc: try_divide(acc[0], acc[1])
    )


def _earlier_offers_window() -> WindowSpec:
    return product_history_window().rowsBetween(*PRECEDING_ROWS_FRAME)


def _get_latest_month(offers: DataFrame) -> date | None:
    return offers.agg(F.max("scrape_month")).first()[0]
