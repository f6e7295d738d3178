"""Load silver and gold incrementally from a per-layer watermark (the last processed scrape date).

A run reads only the partitions after its watermark. It stages its rows, commits the new watermark,
and then publishes the rows, so a failure at any point neither loses nor duplicates data.
Late-arriving rows dated on or before the watermark are skipped; use ``repair.backfill`` to load
them. Full loads and backfills do not advance the watermark, so a run overwrites any partitions
they have written beyond it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelflake.lake import catalog
from shelflake.lake.layout import Lake
from shelflake.plans.gold import to_gold
from shelflake.plans.silver import to_silver
from shelflake.sources.dated_table import DatePartitionedTable
from shelflake.sources.journal import UpsertTable, new_token

INITIAL_WATERMARK = date(1970, 1, 1)


def load_watermark(lake: Lake, layer: str) -> date:
    """Return the ``silver`` or ``gold`` watermark, or ``INITIAL_WATERMARK`` if none is stored."""
    row = _get_watermark_table(lake, layer).read().first()
    return row.last_date if row else INITIAL_WATERMARK


def import_watermark(lake: Lake, layer: str, watermarks: DataFrame) -> None:
    """Import the layer's watermark from a table with ``layer`` and ``last_date`` columns."""
    _get_watermark_table(lake, layer).commit(
        watermarks.filter(col("layer") == layer).select("layer", "last_date")
    )


def run_silver(lake: Lake) -> date:
    """Load bronze partitions after the silver watermark and return the resulting watermark."""
    return _run_incremental_load(
        lake, "silver", lake.bronze.read(), to_silver, lake.silver
    )


def run_gold(lake: Lake) -> date:
    """Load silver partitions after the gold watermark and return the resulting watermark.

    The catalog is refreshed on every run, in case a previous run failed before refreshing it.
    """
    watermark = _run_incremental_load(
        lake, "gold", catalog.register_silver(lake), to_gold, lake.gold
    )
    catalog.register_gold(lake)
    return watermark


def _get_watermark_table(lake: Lake, layer: str) -> UpsertTable:
    schema = "layer string, last_date date"
    return UpsertTable(lake.spark, f"{lake.state}/{layer}_mark", schema, ["layer"])


def _run_incremental_load(
    lake: Lake,
    layer: str,
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target: DatePartitionedTable,
) -> date:
    journal = _get_watermark_table(lake, layer)
    watermark = load_watermark(lake, layer)
    target.publish_committed(journal)
    new_rows = transform(source.filter(col("scrape_date") > watermark))
    if new_rows.isEmpty():
        return watermark
    token = new_token()
    staged_dates = target.stage(new_rows, token).dates()
    target.set_aside(staged_dates)
    watermark = staged_dates[-1]
    entry = lake.spark.sql("SELECT ? AS layer, ? AS last_date", args=[layer, watermark])
    journal.commit(entry, token=token)
    target.publish_committed(journal)
    return watermark
