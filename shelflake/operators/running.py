"""Running totals, ranks and exact quantiles within groups of any size.

A plain window sorts a whole group in one task. Here a group is split into ordered buckets: one
window runs within each bucket, and another runs over one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from shelflake.sources.scratch import materialize

BUCKETS_PER_DOUBLING = 64
SMALLEST_FLOAT = 1e-45

PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def price_bucket(price: Column) -> Column:
    """Return the log-scale bucket of a price, which must be a non-negative 32-bit float.

    For any input, there are under 18,000 buckets with under 200,000 distinct prices each.
    """
    return floor(log2(greatest(price, lit(SMALLEST_FLOAT))) * BUCKETS_PER_DOUBLING)


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    value: Column,
    agg_func: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Aggregate ``value`` over each group's earlier rows (``preceding``) and all rows (``total``).

    ``agg_func`` is ``sum``, ``min`` or ``max``; ``preceding`` is null on a group's first row.
    ``bucket`` must be non-decreasing when sorted by ``order_by``. ``df`` is read twice, so
    materialize it if it is expensive to compute.
    """
    df = df.withColumns({"_bucket": bucket, "_value": value, "_is_row": lit(True)})
    value = col("_value")
    group_window = Window.partitionBy(*keys)
    prior_buckets = group_window.orderBy("_bucket").rowsBetween(*PRECEDING_ROWS_FRAME)
    # Seed each bucket with one extra row that holds the aggregate of all preceding buckets.
    seed_rows = (
        df.groupBy(*keys, "_bucket")
        .agg(agg_func(value).alias("_value"))
        .select(
            *keys,
            "_bucket",
            agg_func(value).over(prior_buckets).alias("_value"),
            agg_func(value).over(group_window).alias("total"),
            lit(False).alias("_is_row"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("_is_row", *order_by)
    prior_rows = bucket_window.rowsBetween(*PRECEDING_ROWS_FRAME)
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                "preceding": agg_func(value).over(prior_rows),
                "total": F.max("total").over(prior_rows),
            }
        )
        .filter("_is_row")
        .drop("_bucket", "_value", "_is_row")
    )


def with_offset(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: Column,
    drop_order: bool = False,
) -> DataFrame:
    """Sum ``size`` over each group's earlier rows (``offset``) and all rows (``total``).

    Any sort columns are supported. The buckets are Spark's range partitions, materialized so that
    both reads see the same boundaries. Set ``drop_order`` to drop large sort columns after the
    first shuffle.
    """
    bucketed = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    if drop_order:
        bucketed = bucketed.sortWithinPartitions(*keys, *order_by)
        bucketed = bucketed.withColumn("_place", monotonically_increasing_id()).drop(
            *order_by
        )
        order_by = ["_place"]
    summed = with_running_aggregate(
        materialize(bucketed), keys, col("_range"), order_by, size
    )
    offset = coalesce("preceding", lit(0))
    return summed.withColumn("offset", offset).drop("_range", "_place", "preceding")


def with_price_ranks(price_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the prices in a table with one ``count`` per group and ``price``.

    ``preceding`` is the number of rows in the group with a lower price; ``total`` is its size.
    """
    bucket = price_bucket(col("price"))
    ranked = with_running_aggregate(
        materialize(price_counts), keys, bucket, ["price"], col("count")
    )
    return ranked.withColumn("preceding", coalesce("preceding", lit(0)))


def price_at_rank(index: Column) -> Column:
    """Aggregate ranked prices to the price at the 0-based ``index`` in a group's sorted rows."""
    return F.max(when(col("preceding") <= index, col("price")))


def price_quantile(fraction: float) -> Column:
    """Aggregate ranked prices to their exact quantile, interpolating linearly."""
    index = (col("total") - 1) * fraction
    lower = price_at_rank(floor(index))
    upper = price_at_rank(ceil(index))
    return lower + (upper - lower) * F.max(index - floor(index))
