"""Estimate a product's fair price from its description alone.

Log price is modelled as a sum of effects, each fitted to the residuals of the previous stages:
category, then numeric features (title sizes, rating and review count), then brand, then title
words. Group and word effects are lookup tables with one row per key, so the model grows with the
catalogue and is applied with joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    struct,
    var_pop,
    when,
    xxhash64,
)

from shelflake.functions.specs import specifications
from shelflake.functions.text import brand, words
from shelflake.history.price_moves import array_median
from shelflake.models.linear import clip, fit_regression
from shelflake.operators.lookup import Lookup
from shelflake.plans.offers import PRODUCT_KEY
from shelflake.sources.scratch import materialize

# Shrinkage pseudocounts: each effect is fitted as if it had this many extra zero-residual products.
PRIOR_PRODUCTS = {"category": 0.1, "brand": 2.0, "term": 0.25}

# Prior variance of the log price among products that share a term.
PRIOR_VARIANCE = 0.01

# Bounds that keep every feature and every fair price finite.
_MAX_AMOUNT = 1e9
_MAX_LOG_PRICE = 80.0


class FairPriceModel:
    """Price model fitted on ``category``, ``title``, ``rating``, ``reviews`` and ``price``."""

    def __init__(self, products: DataFrame) -> None:
        train_df = materialize(_with_product_id_and_brand(products))
        self.overall = train_df.agg(avg(log("price"))).first()[0] or 0.0
        mean_sizes = (
            _extract_sizes(train_df)
            .groupBy("category", "unit")
            .agg(avg("size").alias("typical"))
        )
        self.sizes = Lookup(mean_sizes, ["category", "unit"])

        train_df = materialize(self._start(train_df))
        self.categories = _fit_effects(train_df, "category")
        train_df = materialize(_add_effects(train_df, self.categories))
        self.numeric = fit_regression(
            train_df, _features(), _residual(), untrained=lit(0.0)
        )
        train_df = _add_to_estimate(train_df, self.numeric)
        self.brands = _fit_effects(train_df, "brand")
        self.terms = _fit_terms(_add_effects(train_df, self.brands))

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``fair_price``. Categories, units, brands and terms unseen in training are ignored."""
        df = _add_effects(
            self._start(materialize(_with_product_id_and_brand(products))),
            self.categories,
        )
        df = materialize(
            _add_effects(_add_to_estimate(materialize(df), self.numeric), self.brands)
        )
        term_effects = self.terms.attach(
            _extract_terms(df), spread_by="product"
        ).groupBy("product")
        mean_effect = F.sum(col("effect") * col("weight")) / F.sum("weight")
        df = df.join(term_effects.agg(mean_effect.alias("effect")), "product", "left")
        df = _add_to_estimate(df, coalesce("effect", lit(0.0)))
        log_price = clip(col("estimate"), -_MAX_LOG_PRICE, _MAX_LOG_PRICE)
        return df.select(*products.columns, exp(log_price).alias("fair_price"))

    def _start(self, products: DataFrame) -> DataFrame:
        """Add the baseline estimate and the title's mean log-size deviation from its category."""
        sizes = self.sizes.attach(
            _extract_sizes(products), spread_by="product"
        ).groupBy("product")
        deviations = sizes.agg(avg(col("size") - col("typical")).alias("larger"))
        return products.join(deviations, "product", "left").withColumn(
            "estimate", lit(self.overall)
        )


def predict_new_product_prices(offers: DataFrame, holdout_start: date) -> DataFrame:
    """Train on the months before ``holdout_start`` and score products first seen on or after it."""
    # The median across a product's months is robust to a one-off scraping error.
    train_prices = collect_list(when(col("scrape_month") < holdout_start, col("price")))
    products = materialize(
        offers.groupBy(*PRODUCT_KEY)
        .agg(
            F.min(struct("scrape_month", "price", "rating", "reviews")).alias("first"),
            array_median(train_prices).alias("usual_price"),
        )
        .select(*PRODUCT_KEY, "first.*", "usual_price")
    )
    train_df = products.filter("usual_price IS NOT NULL").withColumn(
        "price", col("usual_price")
    )
    holdout_df = products.filter("usual_price IS NULL")
    return (
        FairPriceModel(train_df)
        .predict(holdout_df)
        .select(*PRODUCT_KEY, "price", "fair_price")
    )


def _with_product_id_and_brand(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {"product": monotonically_increasing_id(), "brand": brand(col("title"))}
    )


def _extract_sizes(products: DataFrame) -> DataFrame:
    specs = products.select("product", "category", inline(specifications(col("title"))))
    return specs.filter(col("amount") < _MAX_AMOUNT).withColumn("size", log1p("amount"))


def _extract_terms(products: DataFrame) -> DataFrame:
    """Explode titles into one row per word, with ``term`` as a hash of category, brand and word.

    This lets a series or model code link variants and relistings of the same product.
    """
    exploded = products.withColumn("word", explode(words(col("title"))))
    return exploded.withColumn("term", xxhash64("category", "brand", "word"))


def _fit_terms(train_df: DataFrame) -> Lookup:
    """Fit term effects, giving more weight to rare terms and those with low residual variance."""
    product_count = count("*")
    effect = F.sum(_residual()) / (product_count + PRIOR_PRODUCTS["term"])
    weight = 1 / (var_pop(_residual()) * product_count + PRIOR_VARIANCE)
    terms = (
        _extract_terms(train_df)
        .groupBy("term")
        .agg(effect.alias("effect"), weight.alias("weight"))
    )
    return Lookup(terms, ["term"])


def _features() -> list[Column]:
    return [
        clip(col("larger"), -2.0, 2.0),
        clip(col("rating"), 0.0, 5.0),
        clip(log1p("reviews"), 0.0, 15.0),
    ]


def _residual() -> Column:
    return log("price") - col("estimate")


def _fit_effects(train_df: DataFrame, key: str) -> Lookup:
    effect = F.sum(_residual()) / (count("*") + PRIOR_PRODUCTS[key])
    return Lookup(train_df.groupBy(key).agg(effect.alias("effect")), [key])


def _add_effects(df: DataFrame, effects: Lookup) -> DataFrame:
    joined = effects.attach(df, spread_by="title", how="left")
    return _add_to_estimate(joined, coalesce("effect", lit(0.0))).drop("effect")


def _add_to_estimate(df: DataFrame, effect: Column) -> DataFrame:
    return df.withColumn("estimate", col("estimate") + effect)
