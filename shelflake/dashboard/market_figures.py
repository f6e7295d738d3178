"""Sales, brand and price metrics per category, computed from the monthly offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    covar_pop,
    desc,
    get,
    grouping_id,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from shelflake.functions.text import brand
from shelflake.operators.lookup import attach
from shelflake.operators.ranking import top_k
from shelflake.operators.running import price_quantile, with_price_ranks
from shelflake.plans.offers import CATEGORY_MONTH_KEY, OFFER_KEY
from shelflake.sources.scratch import materialize

# Aggregation levels of a cube over category and month, ordered by grouping ID.
GRAINS = ("category_month", "category", "month", "all")

TOP_SELLERS = 10
# A price is an outlier if it is below Q1 / factor or above Q3 * factor.
OUTLIER_FACTOR = 5


def aggregate_all_grains(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate over a cube of category and month, labelling each row's level in ``grain``."""
    grain = get(lit(list(GRAINS)), grouping_id().cast("int")).alias("grain")
    totals = df.cube(*CATEGORY_MONTH_KEY).agg(grain, *aggregates)
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def sales_rollup(offers: DataFrame) -> DataFrame:
    """Aggregate offers, distinct titles, purchases and estimated revenue at every grain."""
    bought = coalesce("bought", lit(0))
    return aggregate_all_grains(
        offers,
        F.count("*").alias("offers"),
        count_distinct("title").alias("titles"),
        F.sum(bought).alias("units_bought"),
        F.sum(bought * col("price")).alias("revenue"),
    )


def top_sellers(offers: DataFrame, count: int = TOP_SELLERS) -> DataFrame:
    """Return the best-selling products per category and month, with their share of purchases."""
    sales = materialize(
        offers.filter("bought > 0").select(*OFFER_KEY, "price", "reviews", "bought")
    )
    totals = sales.groupBy(*CATEGORY_MONTH_KEY).agg(F.sum("bought").alias("total"))
    ranked = top_k(
        sales, CATEGORY_MONTH_KEY, [desc("bought"), desc("reviews"), "title"], count
    )
    return ranked.join(totals, CATEGORY_MONTH_KEY).selectExpr(
        *CATEGORY_MONTH_KEY,
        "place",
        "title",
        "price",
        "bought",
        "bought / total AS bought_share",
    )


def brand_shares(offers: DataFrame) -> DataFrame:
    """Compute each brand's share of products and purchases per category and month."""
    brands = materialize(
        offers.groupBy(*CATEGORY_MONTH_KEY, brand(col("title")).alias("brand")).agg(
            F.count("*").alias("products"),
            F.sum(coalesce("bought", lit(0))).alias("units_bought"),
        )
    )
    totals = brands.groupBy(*CATEGORY_MONTH_KEY).agg(
        F.sum("products").alias("all_products"),
        F.sum("units_bought").alias("all_units"),
    )
    return attach(brands, totals, CATEGORY_MONTH_KEY, spread_by="brand").selectExpr(
        *brands.columns,
        "products / all_products AS product_share",
        "try_divide(units_bought, all_units) AS bought_share",
    )


def discount_effect(offers: DataFrame) -> DataFrame:
    """Compute the correlation and least-squares fit of log purchases on discount per category."""
    points = offers.filter("bought > 0 AND mrp >= price").selectExpr(
        "category", "(mrp - price) / mrp AS x", "ln(bought) AS y"
    )
    # Detect constant columns with min and max; a nonzero variance can be floating-point error.
    x_varies, y_varies = (F.min(name) < F.max(name) for name in "xy")
    covariance = when(y_varies, covar_pop("x", "y"))
    slope = when(x_varies, try_divide(coalesce(covariance, lit(0.0)), var_pop("x")))
    correlation = when(
        x_varies, try_divide(covariance, stddev_pop("x") * stddev_pop("y"))
    )
    return points.groupBy("category").agg(
        F.count("*").alias("offers"),
        correlation.alias("correlation"),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
    )


def outlying_prices(offers: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return offers with outlier prices, based on exact quartiles per category and month."""
    prices = materialize(offers.select(*OFFER_KEY, "price"))
    quartiles = (
        with_price_ranks(
            prices.groupBy(*CATEGORY_MONTH_KEY, "price").count(), CATEGORY_MONTH_KEY
        )
        .groupBy(*CATEGORY_MONTH_KEY)
        .agg(price_quantile(0.25).alias("q1"), price_quantile(0.75).alias("q3"))
    )
    price = col("price")
    side = when(price < col("q1") / factor, "low").when(
        price > col("q3") * factor, "high"
    )
    flagged = attach(
        prices, quartiles, CATEGORY_MONTH_KEY, spread_by="title"
    ).withColumn("side", side)
    return flagged.filter("side IS NOT NULL").select(
        *prices.columns, "q1", "q3", "side"
    )
