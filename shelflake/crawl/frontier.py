"""Build the crawl frontier and find the result pages that need to be refetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from shelflake.crawl.extract import card_count, materialize_in_small_batches

SEARCH_URL = "https://shop.example/s?k="
PAGES_PER_CATEGORY = 19

_SEARCH_KEYS = ["run_ended_at", "category"]


def build_page_url(search_url: str = SEARCH_URL) -> Column:
    """Build the search URL for ``category`` and ``page_no``; page 1 has no page parameter."""
    page_no = col("page_no")
    suffix = when(page_no > 1, concat(lit("&page="), page_no)).otherwise("")
    return concat(lit(search_url), "category", suffix).alias("url")


def build_frontier(
    categories: DataFrame,
    num_pages: int = PAGES_PER_CATEGORY,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Return every page to fetch for each distinct category."""
    searches = categories.select("category").distinct()
    return searches.select("category", _explode_page_numbers(num_pages)).select(
        "*", build_page_url(search_url)
    )


def find_crawl_gaps(
    fetches: DataFrame,
    num_pages: int = PAGES_PER_CATEGORY,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """Return the pages of each run and category that yielded no product cards, with the reason.

    A stored page without cards is a gap only if a later page has cards. Otherwise it is past the
    end of the results.
    """
    outcome = try_element_at("outcomes", "page_no")
    reason = (
        when(outcome.isNull(), "not_fetched")
        .when(~outcome.kept, "lost")
        .when(~outcome.good & (col("page_no") < col("last_good")), "no_cards")
    )
    return (
        _aggregate_fetch_outcomes(fetches, num_pages)
        .select("*", _explode_page_numbers(num_pages))
        .select(
            *_SEARCH_KEYS,
            "page_no",
            reason.alias("reason"),
            coalesce(outcome.fetches, lit(0)).alias("fetches"),
            build_page_url(search_url),
        )
        .filter("reason IS NOT NULL")
    )


def _aggregate_fetch_outcomes(fetches: DataFrame, num_pages: int) -> DataFrame:
    """Map page numbers to outcomes and find the last page with cards, per run and category."""
    page_no = col("page_no")
    parsed = fetches.select(
        *_SEARCH_KEYS,
        # Map out-of-range pages to 0; they only indicate that the search was run.
        when(page_no.between(1, num_pages), page_no).otherwise(0).alias("page_no"),
        isnotnull("html").alias("kept"),
        card_count().alias("cards"),
    )
    outcome = expr(
        "struct(count(*) AS fetches, bool_or(kept) AS kept, max(cards) > 0 AS good)"
    )
    outcomes = (
        materialize_in_small_batches(parsed)
        .groupBy(*_SEARCH_KEYS, "page_no")
        .agg(outcome.alias("page"))
    )
    return outcomes.groupBy(*_SEARCH_KEYS).agg(
        map_from_entries(collect_list(struct("page_no", "page"))).alias("outcomes"),
        F.max(when(col("page.good"), page_no)).alias("last_good"),
    )


def _explode_page_numbers(num_pages: int) -> Column:
    return explode(sequence(lit(1), lit(num_pages))).alias("page_no")
