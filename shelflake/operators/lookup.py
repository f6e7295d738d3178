"""Lookup joins that tolerate skewed join keys.

Adaptive execution cannot split a hot key when the other side of the join is an aggregate on that
key, which is typical of a lookup. The lookup table is therefore materialized and its size estimated
first. If it fits the session's broadcast threshold it is broadcast, avoiding a shuffle. Otherwise
it is joined on a salted key: each key's rows are distributed across the shuffle partitions, and
each lookup row is replicated only for the salt values that occur with its key.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, pmod, xxhash64
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from shelflake.sources.scratch import materialize

_FIELD_BYTES = 8
_VARIABLE_WIDTH = (StringType, ArrayType, MapType, StructType)
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


class Lookup:
    """A materialized lookup table with one or a few rows per key, reusable across joins."""

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = materialize(table)
        self.keys = list(keys)
        self.size_in_bytes = _estimate_size_bytes(self.table)

    def is_empty(self) -> bool:
        """Return whether the table is empty, without triggering another Spark job."""
        return self.size_in_bytes == 0

    def attach(self, df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Return the same rows as ``df.join(table, keys, how)``, for an inner or any left join.

        ``spread_by`` names the column hashed for the salt, which should vary within a key. The
        salted join reads ``df`` twice, so materialize it if it is expensive to compute.
        """
        spark = df.sparkSession
        if self.size_in_bytes <= get_broadcast_threshold(spark):
            return df.join(broadcast(self.table), self.keys, how)
        join_keys = [*self.keys, "_salt"]
        salted = df.withColumn(
            "_salt", pmod(xxhash64(spread_by), get_shuffle_partitions(spark))
        )
        salted_lookup = salted.select(join_keys).distinct().join(self.table, self.keys)
        return salted.join(salted_lookup, join_keys, how).drop("_salt")


def attach(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table that is needed only once; see ``Lookup.attach``."""
    return Lookup(table, keys).attach(df, spread_by, how)


def semi_join_on_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the table rows whose key occurs in a materialized batch. Keys must not be skewed.

    The keys of a small batch are broadcast, so the join costs one table scan and no shuffle.
    """
    batch_keys = batch.select(*keys)
    if _estimate_size_bytes(batch_keys) <= get_broadcast_threshold(batch.sparkSession):
        batch_keys = broadcast(batch_keys)
    return table.join(batch_keys, list(keys), "left_semi")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    length_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0L)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    fixed_bytes = _FIELD_BYTES * (len(df.columns) + 1)
    return (
        df.selectExpr(f"sum({' + '.join([str(fixed_bytes), *length_exprs])})").first()[
            0
        ]
        or 0
    )
