"""Tables updated incrementally from a stream of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from shelflake.dashboard.mart_figures import CATEGORY_DATE, filter_categorised
from shelflake.history.product_catalog import ProductCatalog
from shelflake.schemas import SILVER_STAR_COLUMNS
from shelflake.sources.journal import UpsertTable
from shelflake.streaming.runner import for_each_batch, keep_current

_METRICS_SCHEMA = (
    "product_category string, scrape_date date, listings bigint, discounted_listings bigint, "
    "min_price double, avg_price double, max_price double, units_bought bigint"
)


class LiveMetrics:
    """Running dashboard metrics per category and scrape date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, _METRICS_SCHEMA, CATEGORY_DATE)

    def read(self) -> DataFrame:
        """Return the current metrics for each category and date."""
        return self.table.read()

    def follow(self, mart_df: DataFrame) -> DataStreamWriter:
        """Aggregate a stream of mart rows and upsert the results into the metrics table.

        There is no watermark, because late rows must update their scrape date no matter how old it
        is. The state is one small row per category and date.
        """
        price = col("current_price").cast("double")
        metrics_df = (
            filter_categorised(mart_df)
            .groupBy(*CATEGORY_DATE)
            .agg(
                count("*").alias("listings"),
                count_if(col("discount_amount") > 0).alias("discounted_listings"),
                F.min(price).alias("min_price"),
                avg(price).alias("avg_price"),
                F.max(price).alias("max_price"),
                F.sum(coalesce("last_month_sales", lit(0))).alias("units_bought"),
            )
        )
        return keep_current(metrics_df, self.table)


def upsert_products(catalog: ProductCatalog, silver_df: DataFrame) -> DataStreamWriter:
    """Upsert a stream of silver rows into the catalog. Batch replays are idempotent."""
    checkpoint_path = catalog.table.folder / "checkpoint"
    # foreachBatch receives every column, so drop those the catalog does not use beforehand.
    pruned_df = silver_df.drop("image_url", "product_name", *SILVER_STAR_COLUMNS)
    return for_each_batch(
        pruned_df, lambda batch_df, _: catalog.merge(batch_df), checkpoint_path
    )
