"""Top-k selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by``, with a 1-based rank in ``place``.

    For ``k`` up to 1,000 Spark plans this as a ``WindowGroupLimit`` before the shuffle, so every
    task sends at most ``k`` rows per group however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
