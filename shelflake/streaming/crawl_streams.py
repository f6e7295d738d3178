"""Streaming jobs for active crawls: join cards to their popovers and monitor failed fetches."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    session_window,
    struct,
    timestamp_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from shelflake.crawl.extract import card_count, page_cards, with_histogram
from shelflake.functions.dates import epoch_micros, hour_start
from shelflake.sources.files import Folder
from shelflake.sources.journal import UpsertTable
from shelflake.streaming.runner import catch_up, keep_current

# A popover matches a card if it was captured within this interval after the page was fetched.
POPOVER_WAIT = "10 minutes"
# Allowed lateness for out-of-order events in each of the two streams.
WATERMARK_DELAY = "1 hour"

_MICROS_BEFORE_1970 = (datetime(1970, 1, 1) - datetime.min) // timedelta(microseconds=1)

_CARD_KEY = ["page_id", "card_no"]
_CARD_SCHEMA = (
    "page_id bigint, card_no int, category string, title string, matched boolean, "
    "star_rating_percentage string"
)
_HEALTH_SCHEMA = (
    "category string, hour_start timestamp_ntz, fetches bigint, lost_pages bigint, "
    "empty_pages bigint, cards bigint"
)


class RatedCards:
    """A table of product cards with their star histograms, joined from two streams.

    Cards and popovers are matched in a session window. Unlike a stream-stream join, this
    deduplicates popovers before the shuffle and keeps a single state row per card.

    A card is emitted once both watermarks have passed its window. Crawls can be weeks apart, so
    ``end_crawl`` advances the watermarks when no more pages are expected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.folder.create("crawl_ends")

    def read(self) -> DataFrame:
        """Return the cards written so far."""
        return self.spark.read.schema(_CARD_SCHEMA).parquet(self.folder / "cards")

    def end_crawl(self, writer: DataStreamWriter, pages_df: DataFrame) -> int:
        """Run the ``writer`` from ``follow`` and flush pending cards for the crawl in ``pages_df``.

        No crawl may start within the next two hours. The backlog is drained before the watermark
        is advanced, so that it is not treated as late data. Returns the number of late rows.
        """
        late_row_count = catch_up(writer)
        end_marker_time = _event_time(F.max("fetched_at")) + expr(
            f"2 * INTERVAL {WATERMARK_DELAY}"
        )
        end_marker_df = pages_df.agg(end_marker_time.alias("time")).dropna()
        end_marker_df.write.mode("append").parquet(self.folder / "crawl_ends")
        return late_row_count + catch_up(writer)

    def follow(self, pages_df: DataFrame, popovers_df: DataFrame) -> DataStreamWriter:
        """Join the streams, using watermarks to limit state to roughly the last hour of cards."""
        fetched_at = _event_time(col("fetched_at"))
        captured_at = _event_time(col("captured_at"))
        cards_df = page_cards(pages_df).select(
            *_CARD_KEY,
            fetched_at,
            struct(fetched_at, "category", "title").alias("card"),
        )
        histograms_df = with_histogram(popovers_df).select(
            *_CARD_KEY,
            captured_at,
            struct(captured_at, "star_rating_percentage").alias("popover"),
        )
        events_df = self._with_watermark(cards_df).unionByName(
            self._with_watermark(histograms_df), allowMissingColumns=True
        )
        sessions_df = events_df.groupBy(
            *_CARD_KEY, session_window("time", f"{POPOVER_WAIT} 1 second")
        ).agg(F.min("card").alias("card"), collect_set("popover").alias("popovers"))
        writer = _match_cards_to_popovers(
            sessions_df.filter("card IS NOT NULL")
        ).writeStream.format("parquet")
        return writer.options(
            path=self.folder / "cards", checkpointLocation=self.folder / "checkpoint"
        )

    def _with_watermark(self, events_df: DataFrame) -> DataFrame:
        end_markers_df = self.spark.readStream.schema("time timestamp").parquet(
            self.folder / "crawl_ends"
        )
        combined_df = events_df.unionByName(end_markers_df, allowMissingColumns=True)
        return combined_df.withWatermark("time", WATERMARK_DELAY)


class CrawlHealth:
    """Counts of fetches, failed fetches, empty pages and cards per category and clock hour."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(
            spark, path, _HEALTH_SCHEMA, ["category", "hour_start"]
        )

    def read(self) -> DataFrame:
        """Return the current metrics for each category and hour."""
        return self.table.read()

    def follow(self, pages_df: DataFrame) -> DataStreamWriter:
        """Aggregate a stream of fetches by category and event hour, with no limit on lateness."""
        fetches_df = pages_df.select(
            "category",
            hour_start(col("fetched_at")).alias("hour_start"),
            isnull("html").alias("lost"),
            card_count().alias("cards"),
        )
        metrics_df = fetches_df.groupBy(*self.table.keys).agg(
            count("*").alias("fetches"),
            count_if("lost").alias("lost_pages"),
            count_if(~col("lost") & (col("cards") == 0)).alias("empty_pages"),
            F.sum("cards").alias("cards"),
        )
        return keep_current(metrics_df, self.table)


def _match_cards_to_popovers(sessions_df: DataFrame) -> DataFrame:
    """Match each card to the earliest popover in its session captured within ``POPOVER_WAIT``."""
    fetched_at = col("card.time")
    deadline = fetched_at + expr(f"INTERVAL {POPOVER_WAIT}")
    candidates = F.filter(
        "popovers", lambda popover: popover["time"].between(fetched_at, deadline)
    )
    return sessions_df.withColumn("popover", array_min(candidates)).select(
        *_CARD_KEY,
        "card.category",
        "card.title",
        isnotnull("popover").alias("matched"),
        "popover.star_rating_percentage",
    )


def _event_time(timestamp: Column) -> Column:
    """Convert an NTZ timestamp to event time, offset as watermarks treat pre-1970 rows as late."""
    return timestamp_micros(epoch_micros(timestamp) + _MICROS_BEFORE_1970).alias("time")
