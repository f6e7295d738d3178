"""Report the backlog beyond a date watermark and the late-arriving data that it skips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from shelflake.lake.incremental import INITIAL_WATERMARK
from shelflake.operators.columns import explode_labelled_rows
from shelflake.operators.lookup import attach
from shelflake.operators.running import PRECEDING_ROWS_FRAME
from shelflake.plans.bronze import to_bronze
from shelflake.plans.silver import has_title, selling_price, with_parsed_values
from shelflake.sources.scratch import materialize

# Layer -> the row count column of its upstream layer.
_SOURCE_ROWS = {"silver": "bronze_rows", "gold": "silver_rows"}


def compute_backlog(bronze: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the pending row and date counts and the next watermark for silver and gold."""
    stored = watermarks.filter(col("layer").isin(*_SOURCE_ROWS)).select(
        "layer", "last_date"
    )
    last_dates = dict.fromkeys(_SOURCE_ROWS, INITIAL_WATERMARK) | dict(stored.collect())
    daily_counts = (
        with_parsed_values(bronze.filter(col("scrape_date") > min(last_dates.values())))
        .groupBy("scrape_date")
        .agg(
            count("*").alias("bronze_rows"),
            count_if(has_title() & selling_price().isNotNull()).alias("silver_rows"),
        )
    )
    latest_silver_date = F.max(when(col("silver_rows") > 0, col("scrape_date")))
    layer_metrics = {}
    for layer, count_col in _SOURCE_ROWS.items():
        watermark = lit(last_dates[layer])
        pending = when(col("scrape_date") > watermark, col(count_col))
        layer_metrics[layer] = {
            "last_date": watermark,
            "pending_rows": coalesce(F.sum(pending), lit(0)),
            "pending_dates": count_if(pending > 0),
            "has_work": count_if(pending > 0) > 0,
            "next_mark": greatest(latest_silver_date, watermark),
        }
    return daily_counts.select(explode_labelled_rows("layer", layer_metrics))


def find_late_arrivals(raw: DataFrame) -> DataFrame:
    """Return deliveries that arrived after a nightly job's watermark had reached their date."""
    deliveries = materialize(
        to_bronze(raw, keep=["source_file", "arrived_at"])
        .groupBy("source_file", "arrived_at", "scrape_date")
        .agg(count("*").alias("missed_rows"))
        .withColumn("arrival_day", col("arrived_at").cast("date"))
    )
    # There is one watermark per calendar day, which bounds both this window and the broadcast.
    prior_days = Window.orderBy("arrival_day").rowsBetween(*PRECEDING_ROWS_FRAME)
    watermarks = (
        deliveries.groupBy("arrival_day")
        .agg(F.max("scrape_date").alias("newest"))
        .select("arrival_day", F.max("newest").over(prior_days).alias("prior_mark"))
    )
    first_arrivals = deliveries.groupBy("source_file").agg(
        F.min("arrived_at").alias("first_arrival")
    )
    late = deliveries.join(broadcast(watermarks), "arrival_day").filter(
        "scrape_date <= prior_mark"
    )
    return attach(
        late, first_arrivals, ["source_file"], spread_by="arrived_at"
    ).selectExpr(
        "source_file",
        "arrived_at",
        "scrape_date",
        "prior_mark",
        "datediff(prior_mark, scrape_date) AS days_behind",
        "missed_rows",
        "first_arrival < arrived_at AS redelivered",
    )
