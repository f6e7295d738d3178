"""Alert when a product's price drops significantly below its historical minimum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least
from pyspark.sql.streaming import DataStreamWriter

from shelflake.operators.lookup import semi_join_on_keys
from shelflake.operators.running import with_running_aggregate
from shelflake.plans.offers import PRODUCT_KEY, select_valid_listings
from shelflake.sources.journal import Journal, UpsertTable
from shelflake.sources.scratch import materialize
from shelflake.streaming.runner import for_each_batch

DROP_PERCENT = 10

_ALERT_SCHEMA = "category string, title string, arrived_at timestamp_ntz, price double, previous_low double"
_LOWEST_PRICE_SCHEMA = "category string, title string, low double"
_ARRIVAL_KEY = [*PRODUCT_KEY, "arrived_at"]


class PriceDropAlerts:
    """Maintain the price drop alerts and a table of each product's lowest price so far.

    The lowest prices are stored in a table rather than in per-key streaming state, so that each
    micro-batch is pre-aggregated to one row per product and arrival time before it is grouped
    by product.
    """

    def __init__(
        self, spark: SparkSession, path: str, percent: int = DROP_PERCENT
    ) -> None:
        self.path = path
        self.percent = percent
        self.alerts = Journal(spark, f"{path}/alerts", _ALERT_SCHEMA)
        self.lows = UpsertTable(
            spark, f"{path}/lows", _LOWEST_PRICE_SCHEMA, PRODUCT_KEY
        )

    def read(self) -> DataFrame:
        """Return all committed alerts."""
        return self.alerts.read()

    def follow(self, silver_stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer that detects price drops in the silver stream.

        Rows must arrive in ``arrived_at`` order, with equal timestamps in the same micro-batch.
        """
        listings = select_valid_listings(silver_stream, keep=["arrived_at"]).select(
            *_ARRIVAL_KEY, "price"
        )
        return for_each_batch(listings, self._process, f"{self.path}/checkpoint")

    def _process(self, listings: DataFrame, batch_id: int) -> None:
        arrivals = materialize(
            listings.groupBy(*_ARRIVAL_KEY).agg(F.min("price").alias("price"))
        )
        arrival_date = col("arrived_at").cast("date")
        running_min_df = with_running_aggregate(
            arrivals, PRODUCT_KEY, arrival_date, ["arrived_at"], col("price"), F.min
        )
        is_price_drop = col("price") * 100 <= col("previous_low") * (100 - self.percent)
        # Emit a new low only from each product's first row in the batch (``preceding`` is null).
        is_new_low = expr("preceding IS NULL AND (low IS NULL OR total < low)")
        events = materialize(
            running_min_df.join(
                semi_join_on_keys(self.lows.read(), arrivals, PRODUCT_KEY),
                PRODUCT_KEY,
                "left",
            )
            .withColumn("previous_low", least("preceding", "low"))
            .filter(is_price_drop | is_new_low)
        )
        alerts = events.filter(is_price_drop).select(*arrivals.columns, "previous_low")
        # Commit alerts first: until they are committed, a replayed batch must read the old lows.
        self.alerts.commit(alerts, batch_id)
        self.lows.commit(
            events.filter(is_new_low).selectExpr(*PRODUCT_KEY, "total AS low"), batch_id
        )
