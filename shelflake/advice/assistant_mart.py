"""The second gold mart: one fact sheet per product, for use by a shopping assistant.

The assistant filters on the typed columns and quotes ``fact_sheet``. It must not present defaults
as facts, so values imputed in silver (a rating of 0, zero star percentages, the placeholder image,
a list price equal to the price) are reset to null here and omitted from the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    exp,
    log,
    reverse,
    sha2,
    size,
    struct,
    to_json,
    when,
)

from shelflake.advice.fact_sheets import fact_sheet, format_specs
from shelflake.advice.shortlists import weighted_rating
from shelflake.advice.timing import price_verdict
from shelflake.functions.stars import PLAUSIBLE_SUM_RANGE
from shelflake.functions.text import brand
from shelflake.operators.columns import collect_sorted_structs
from shelflake.operators.lookup import attach
from shelflake.plans.offers import (
    OFFER_KEY,
    PRODUCT_KEY,
    select_valid_listings,
    deduplicate_listings,
)
from shelflake.plans.silver import DEFAULT_IMAGE
from shelflake.schemas import SILVER_STAR_COLUMNS
from shelflake.sources.scratch import materialize


def product_facts(silver: DataFrame, default_image: str = DEFAULT_IMAGE) -> DataFrame:
    """Return one row per product ever listed, with its latest offer, history and category stats.

    ``product_key`` is stable across runs, and ``fact_digest`` changes exactly when the text does,
    so a search index only has to refresh the sheets that changed.
    """
    products = materialize(_summarize_product_history(silver, default_image))
    latest_month = products.agg(F.max("scrape_month")).scalar()
    category_stats = products.groupBy("category").agg(
        F.round(exp(avg(log("price"))), 2).alias("category_typical_price"),
        avg("rating").alias("category_rating"),
    )
    facts = attach(products, category_stats, ["category"], spread_by="title").select(
        sha2(to_json(array(*PRODUCT_KEY)), 256).alias("product_key"),
        *PRODUCT_KEY,
        brand(col("title")).alias("brand"),
        format_specs(col("title")).alias("specs"),
        (col("scrape_month") == latest_month).alias("is_current"),
        "first_seen",
        "last_seen",
        "months_seen",
        "price",
        "mrp",
        (1 - col("price") / col("mrp")).alias("discount"),
        "lowest_price",
        "highest_price",
        "price_verdict",
        "category_typical_price",
        "rating",
        "reviews",
        F.round(weighted_rating(col("category_rating")), 2).alias("weighted_rating"),
        "positive_percentage",
        "critical_percentage",
        "bought",
        "image_url",
    )
    fact_sheets = facts.withColumn("fact_sheet", fact_sheet())
    return fact_sheets.withColumn("fact_digest", sha2("fact_sheet", 256))


def _summarize_product_history(silver: DataFrame, default_image: str) -> DataFrame:
    details = _scraped_detail_structs(default_image)
    monthly_offers = deduplicate_listings(
        select_valid_listings(silver.withColumns(details), keep=list(details)),
        OFFER_KEY,
        first_seen=F.min("scrape_date"),
        last_seen=F.max("scrape_date"),
        **{name: F.max(name) for name in details},
    )
    offer_history = collect_sorted_structs(
        "scrape_month", "price", "mrp", "reviews", "rating", "bought"
    )
    products = monthly_offers.groupBy(*PRODUCT_KEY).agg(
        reverse(offer_history).alias("newest_first"),
        F.min("first_seen").alias("first_seen"),
        *(F.max(name).alias(name) for name in ("last_seen", *details)),
    )
    latest_offer = col("newest_first")[0]
    prices = col("newest_first.price")
    previous_min_price = array_min(F.slice(prices, 2, size(prices)))
    is_rated = (latest_offer["reviews"] > 0) & latest_offer["rating"].between(1, 5)
    return products.select(
        *PRODUCT_KEY,
        "first_seen",
        "last_seen",
        size(prices).alias("months_seen"),
        *(
            latest_offer[name].alias(name)
            for name in ("scrape_month", "price", "reviews")
        ),
        when(latest_offer["mrp"] > latest_offer["price"], latest_offer["mrp"]).alias(
            "mrp"
        ),
        when(is_rated, latest_offer["rating"]).alias("rating"),
        when(latest_offer["bought"] > 0, latest_offer["bought"]).alias("bought"),
        array_min(prices).alias("lowest_price"),
        array_max(prices).alias("highest_price"),
        price_verdict(latest_offer["price"], previous_min_price).alias("price_verdict"),
        "opinions.positive_percentage",
        "opinions.critical_percentage",
        "photo.image_url",
    )


def _scraped_detail_structs(default_image: str) -> dict[str, Column]:
    """Build structs with ``run_timestamp`` first, so ``max`` picks the latest non-imputed value."""
    five, four, three, two, one = (
        col(name).cast("double") for name in SILVER_STAR_COLUMNS
    )
    has_histogram = (five + four + three + two + one).between(*PLAUSIBLE_SUM_RANGE)
    positive_pct = (five + four).alias("positive_percentage")
    critical_pct = (two + one).alias("critical_percentage")
    has_image = ~col("image_url").isin("", default_image)
    return {
        "opinions": when(
            has_histogram, struct("run_timestamp", positive_pct, critical_pct)
        ),
        "photo": when(has_image, struct("run_timestamp", "image_url")),
    }
