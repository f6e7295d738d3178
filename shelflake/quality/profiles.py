"""Profile any layer: null counts, row counts, summary statistics and a preview.

Column profiles aggregate all columns in a single pass, then unpivot the resulting row into one
row per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    inline_outer,
)

from shelflake.functions.numbers import parse_decimal
from shelflake.plans.gold import to_gold
from shelflake.plans.silver import to_silver
from shelflake.schemas import GOLD_SCHEMA, MISSING_VALUE, SILVER_SCHEMA

PREVIEW_ROWS = 5


def null_profile(rows: DataFrame) -> DataFrame:
    """Count SQL nulls and missing-value placeholders in each column."""

    def build_counts_sql(name: str, data_type: str) -> str:
        placeholders = (
            f"count_if(`{name}` = '{MISSING_VALUE}')" if data_type == "string" else "0L"
        )
        nulls = f"count(*) - count(`{name}`)"
        return f"count(*) AS row_count, {nulls} AS null_count, {placeholders} AS string_null_count"

    return _aggregate_per_column(
        rows,
        {name: build_counts_sql(name, data_type) for name, data_type in rows.dtypes},
    )


def profile_layer_nulls(bronze: DataFrame) -> DataFrame:
    """Compute ``null_profile`` for bronze and the derived silver and gold, cleaning only once."""

    def build_aliases(layer: str, names: Iterable[str]) -> dict[str, str]:
        return {name: f"{layer}:{name}" for name in names}

    silver_aliases = build_aliases("silver", SILVER_SCHEMA)
    silver = to_silver(bronze).withColumns(
        {alias: col(name) for name, alias in silver_aliases.items()}
    )
    cleaned = to_gold(silver, keep=list(silver_aliases.values())).withColumnsRenamed(
        build_aliases("gold", GOLD_SCHEMA)
    )
    raw = bronze.withColumnsRenamed(build_aliases("bronze", bronze.columns))
    profiles = null_profile(raw).unionByName(null_profile(cleaned))
    return profiles.selectExpr(
        "substring_index(column_name, ':', 1) AS layer",
        "substring_index(column_name, ':', -1) AS column_name",
        "* EXCEPT (column_name)",
    )


def text_summary(rows: DataFrame) -> DataFrame:
    """Compute each string column's count, min and max, plus mean and stddev of numeric values."""
    string_columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    numeric_columns = {
        f"{name} as number": parse_decimal(col(name), padding=" ")
        for name in string_columns
    }
    statistics = {
        name: f"count(`{name}`) AS value_count, count(`{numeric_name}`) AS numeric_count, "
        f"avg(`{numeric_name}`) AS mean, stddev_samp(`{numeric_name}`) AS stddev, "
        f"min(`{name}`) AS min_value, max(`{name}`) AS max_value"
        for name, numeric_name in zip(string_columns, numeric_columns)
    }
    return _aggregate_per_column(rows.withColumns(numeric_columns), statistics)


def count_rows_by_date(rows: DataFrame) -> DataFrame:
    """Count rows and crawl runs per scrape date, and include the table's total row count."""
    daily_counts = rows.groupBy("scrape_date").agg(
        F.count("*").alias("row_count"), count_distinct("run_timestamp").alias("runs")
    )
    # The unpartitioned window is safe because it holds only one row per calendar day.
    return daily_counts.withColumn(
        "total_rows", F.sum("row_count").over(Window.partitionBy())
    )


def preview(rows: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the latest ``count`` rows, sorted by every column for a deterministic result.

    The cutoff is computed from ``scrape_date`` alone, so no other column is read for older rows.
    """
    dates = rows.select("scrape_date").orderBy(desc("scrape_date")).limit(count)
    latest_rows = rows.filter(
        col("scrape_date") >= dates.agg(F.min("scrape_date")).scalar()
    )
    tiebreakers = [
        asc_nulls_last(name) for name in rows.columns if name != "scrape_date"
    ]
    return latest_rows.orderBy(desc("scrape_date"), *tiebreakers).limit(count)


def _aggregate_per_column(rows: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    structs = ", ".join(
        f"struct('{name}' AS column_name, {agg_sql})"
        for name, agg_sql in aggregates.items()
    )
    return rows.selectExpr(f"array({structs}) AS profile").select(
        inline_outer("profile")
    )
