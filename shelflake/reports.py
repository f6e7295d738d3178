"""Write the dashboard and advisor report tables from a persisted lake.

Each named query starts from the raw history. To avoid repeating the cleaning for every report in a
scheduled run, these reports read the persisted silver and gold tables and share one offers table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelflake.advice import assistant_mart, shortlists, timing, unit_prices
from shelflake.dashboard import market_figures, mart_figures, summaries
from shelflake.history import assortment, demand, price_index, price_moves
from shelflake.lake.layout import Lake
from shelflake.plans.gold import get_latest_snapshot
from shelflake.plans.offers import build_monthly_offers
from shelflake.sources.scratch import write_scratch_table

# Report name -> (``_ReportSources`` attribute to read, function that builds the report).
REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "category_kpis": ("gold", mart_figures.headline_figures),
    "category_star_mix": ("gold", mart_figures.star_mix),
    "approx_price_quantiles": ("gold", summaries.price_percentiles),
    "top_discounts": ("latest_gold", mart_figures.deepest_discounts),
    "price_band_histogram": ("latest_gold", mart_figures.price_histogram),
    "frequent_title_words": ("silver", summaries.frequent_words),
    "assistant_product_mart": ("silver", assistant_mart.product_facts),
    "category_month_rollup": ("offers", market_figures.sales_rollup),
    "best_sellers": ("offers", market_figures.top_sellers),
    "brand_share": ("offers", market_figures.brand_shares),
    "discount_sales_correlation": ("offers", market_figures.discount_effect),
    "price_outliers": ("offers", market_figures.outlying_prices),
    "monthly_price_panel": ("offers", price_moves.panel),
    "price_changes": ("offers", price_moves.changes),
    "inflated_mrp_offers": ("offers", price_moves.inflated_list_prices),
    "assortment_churn": ("offers", assortment.churn),
    "listing_survival": ("offers", assortment.survival),
    "review_growth": ("offers", demand.review_growth),
    "price_elasticity": ("offers", demand.price_elasticity),
    "category_price_index": ("offers", price_index.chained_index),
    "quality_adjusted_price_index": ("offers", price_index.fixed_effects_index),
    "buy_now_signals": ("offers", timing.price_signals),
    "title_specs": ("offers", unit_prices.price_per_unit),
    "weighted_rating_leaders": ("current_offers", shortlists.rating_leaders),
    "price_rating_frontier": ("current_offers", shortlists.unbeaten_offers),
    "cheaper_alternatives": ("current_offers", shortlists.cheaper_alternatives),
}


def publish_reports(
    lake: Lake, output_dir: str, names: Iterable[str] = tuple(REPORTS)
) -> None:
    """Write each named report to ``<output_dir>/<name>``.

    Use a separate output directory for each run. The write fails if a report already exists.
    """
    sources = _ReportSources(lake)
    for name in names:
        source_name, build_report = REPORTS[name]
        build_report(getattr(sources, source_name)).write.parquet(
            f"{output_dir}/{name}"
        )


class _ReportSources:
    """Source tables for reports. The offer tables are built lazily on first access."""

    def __init__(self, lake: Lake) -> None:
        self.silver = lake.silver.read()
        self.gold = lake.gold.read()
        self.latest_gold = get_latest_snapshot(self.gold)

    @cached_property
    def offers(self) -> DataFrame:
        return write_scratch_table(build_monthly_offers(self.silver), "offers")

    @cached_property
    def current_offers(self) -> DataFrame:
        latest_month = self.offers.agg(F.max("scrape_month")).scalar()
        return self.offers.filter(col("scrape_month") == latest_month)
