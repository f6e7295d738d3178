"""Assign rows to shards by consistent hashing, so few rows move when the set of shards changes.

The lookup table is populated as in Maglev hashing (Eisenbud et al., NSDI 2016). Its size is prime,
so an offset and a step, both hashed from a shard's name, generate a permutation of all slots: the
shard's preference list. Shards claim their most preferred free slot in round-robin order. Slot
counts differ by at most one between shards, and assigning a row takes one hash and one lookup.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, struct, xxhash64

from shelflake.llm.corpus import unpack_row

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def shard_names(num_shards: int) -> list[str]:
    """Generate shard names. Increasing the count preserves existing names and most assignments."""
    return [f"shard-{i:05d}" for i in range(num_shards)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot, ignoring order and duplicates in ``shards``."""
    names = sorted(set(shards))
    if not 0 < len(names) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"need at least one shard, a slot for each, and at most {MAX_TABLE_SIZE}"
        )
    if size < 2 or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be prime, and {size} is not")

    next_slot = {
        name: xxhash.xxh64_intdigest(name.encode(), 0) % size for name in names
    }
    step = {
        name: xxhash.xxh64_intdigest(name.encode(), 1) % (size - 1) + 1
        for name in names
    }
    shard_by_slot: dict[int, str] = {}
    for name in islice(cycle(names), size):
        while next_slot[name] in shard_by_slot:
            next_slot[name] = (next_slot[name] + step[name]) % size
        shard_by_slot[next_slot[name]] = name
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    ``key`` is the shard key: rows with equal keys share a shard, as do all rows with a null key.
    The input is not shuffled. Keep ``table_size`` fixed and much larger than the number of shards.
    """
    lookup_table = pa.table(
        {"slot": range(table_size), "shard": build_lookup_table(shards, table_size)}
    )
    lookup_df = df.sparkSession.createDataFrame(lookup_table)
    slot = pmod(xxhash64(key), table_size).alias("slot")
    assigned = df.select(struct("*").alias("row"), slot).join(
        broadcast(lookup_df), "slot"
    )
    return unpack_row(assigned, slot=col("slot"), shard=col("shard"))


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new path, partitioned by shard, and read it back.

    A shard that is too large for one task is split across multiple tasks and Parquet files.
    """
    assigned = assign_shards(df, shards, key, table_size)
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(assigned.schema).parquet(path)
