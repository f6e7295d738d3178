"""Named queries that run the streaming jobs over the input tables and return their final tables.

Stateful jobs are stopped and restarted partway through the input.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shelflake.history.product_catalog import ProductCatalog
from shelflake.lake.layout import scratch_lake
from shelflake.plans import inputs
from shelflake.plans.bronze import to_bronze
from shelflake.plans.gold import to_gold
from shelflake.plans.silver import to_silver
from shelflake.sources import replay
from shelflake.sources.scratch import create_scratch_folder
from shelflake.sources.tables import read_documents, read_table, stream_table
from shelflake.streaming import layers
from shelflake.streaming.crawl_streams import CrawlHealth, RatedCards
from shelflake.streaming.live_tables import LiveMetrics, upsert_products
from shelflake.streaming.price_drops import PriceDropAlerts


def landing_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three layers from the landing folder to the mart, and again after more files land."""
    lake = scratch_lake(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    for file_batch in replay.deliveries(
        read_table(spark, data_dir, "landing_files"), "modified_at"
    ):
        layers.run_all_layers(
            lake, replay.unpack_landing_files(file_batch, landing_dir)
        )
    return spark.table(lake.gold.entry.name)


def pages_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job from fetched pages to the mart, and again after more crawls."""
    lake = scratch_lake(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    pages = read_documents(spark, data_dir, "result_pages")
    popovers = read_documents(spark, data_dir, "rating_popovers")
    for crawled_pages in (replay.deliveries(pages, "run_ended_at")[0], pages):
        layers.run_crawl(lake, crawled_pages, popovers, landing_dir)
    return spark.table(lake.gold.entry.name)


def stream_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the landing folder and load each CSV file into bronze exactly once."""
    lake = scratch_lake(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    for file_batch in replay.deliveries(
        read_table(spark, data_dir, "landing_files"), "modified_at"
    ):
        layers.stream_landing_to_bronze(
            lake, replay.unpack_landing_files(file_batch, landing_dir)
        )
    return lake.bronze.read()


def stream_card_popover_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product cards with their rating histograms from separate page and popover streams."""
    cards = RatedCards(spark, create_scratch_folder(spark, "rated_cards"))
    pages = read_table(spark, data_dir, "result_pages")
    popovers = read_table(spark, data_dir, "rating_popovers")
    (page_stream,) = replay.replay_arrivals(pages, "fetched_at", cuts=())
    (popover_stream,) = replay.replay_arrivals(popovers, "captured_at", cuts=())
    cards.end_crawl(cards.follow(page_stream, popover_stream), pages)
    return cards.read()


def _replay_silver_arrivals(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    for raw_stream in replay.replay_arrivals(inputs.raw(spark, data_dir), "arrived_at"):
        yield to_silver(to_bronze(raw_stream, keep=["arrived_at"]), keep=["arrived_at"])
