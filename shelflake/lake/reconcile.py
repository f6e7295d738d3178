"""Reconcile each stored layer against its upstream source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    least,
    lit,
    octet_length,
    sha2,
    unhex,
)

from shelflake.lake.layout import Lake
from shelflake.plans.bronze import to_bronze
from shelflake.plans.gold import to_gold
from shelflake.plans.silver import to_silver


def reconcile(lake: Lake, raw: DataFrame) -> DataFrame:
    """Count expected, stored, missing and surplus rows per layer and scrape date.

    Bronze should contain each distinct ``raw`` record with a valid date exactly once. Silver and
    gold should match the result of transforming their stored upstream layer. Rows are compared on
    all columns, so a modified row counts as both missing and surplus. A missing data file counts
    as missing rows. No layer is modified.
    """
    bronze, silver, gold = (
        table.read(skip_lost_files=True)
        for table in (lake.bronze, lake.silver, lake.gold)
    )
    reports = [
        _compare_layer(
            "bronze", to_bronze(raw), bronze.drop("file_path"), expect_once=True
        ),
        _compare_layer("silver", to_silver(bronze), silver),
        _compare_layer("gold", to_gold(silver), gold),
    ]
    return reduce(DataFrame.union, reports)


def write_reconciliation(lake: Lake, raw: DataFrame, path: str) -> DataFrame:
    """Write the ``reconcile`` report to a new Parquet directory and read it back."""
    report = reconcile(lake, raw)
    report.write.parquet(path)
    return lake.spark.read.schema(report.schema).parquet(path)


def _compare_layer(
    layer: str, expected: DataFrame, stored: DataFrame, expect_once: bool = False
) -> DataFrame:
    """Compare expected and stored rows in one aggregation, shuffling hashes instead of rows."""
    combined = expected.withColumn("is_stored", lit(False)).unionByName(
        stored.withColumn("is_stored", lit(True))
    )
    expected_count = count_if(~col("is_stored"))
    digest_counts = combined.groupBy("scrape_date", _row_digest(stored.dtypes)).agg(
        (least(expected_count, lit(1)) if expect_once else expected_count).alias("due"),
        count_if("is_stored").alias("held"),
    )
    return digest_counts.groupBy(lit(layer).alias("layer"), "scrape_date").agg(
        F.sum("due").alias("expected_rows"),
        F.sum("held").alias("stored_rows"),
        expr("sum(greatest(due - held, 0))").alias("missing_rows"),
        expr("sum(greatest(held - due, 0))").alias("surplus_rows"),
        expr("every(due = held)").alias("passed"),
    )


def _row_digest(dtypes: list[tuple[str, str]]) -> Column:
    """Return the SHA-256 of a canonical row serialization that is identical only for equal rows."""

    def serialize_column(name: str, dtype: str) -> Column:
        value = col(name)
        if dtype == "string":
            value = concat(octet_length(value).cast("string"), lit(":"), value)
        elif dtype in ("float", "double"):
            # Add zero to normalize -0.0 to 0.0, so equal values get the same hash.
            value = value + lit(0).cast(dtype)
        return coalesce(value.cast("string"), lit(""))

    serialized_row = concat_ws(
        ",", *(serialize_column(name, dtype) for name, dtype in dtypes)
    )
    return unhex(sha2(serialized_row, 256)).alias("digest")
