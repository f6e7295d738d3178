"""Many-to-many joins that stay balanced when a join key is skewed.

Adaptive execution splits a join by the size of its input, but a key with ten thousand rows on each
side is a small input with a huge output. Here each key's rows are counted first, and its pairs are
split into a grid of tiles that are distributed across tasks. Every pair is in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelflake.operators.lookup import Lookup, get_shuffle_partitions

TILE_SIDE = 2000


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    tile_size: int = TILE_SIDE,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` column for ``join_tiles``, with about ``tile_size`` rows per side and tile.

    ``left_id`` and ``right_id`` name columns that vary within a key. Rows with no matching key on
    the other side are dropped. Both sides are read more than once, so materialize expensive inputs.
    """
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        ceil(count_if("is_left") / tile_size).alias("_rows"),
        ceil(count_if(~col("is_left")) / tile_size).alias("_columns"),
    )
    grids = Lookup(grid_sizes.filter("_rows > 0 AND _columns > 0"), keys)

    def with_tile(df: DataFrame, id_col: str, row: Column, column: Column) -> DataFrame:
        tiled = (
            grids.attach(df, id_col)
            .withColumn("_row", row)
            .withColumn("_column", column)
        )
        return tiled.selectExpr(*df.columns, "_row * _columns + _column AS tile")

    def hash_to_index(count_col: str, id_col: str) -> Column:
        return pmod(xxhash64(id_col), col(count_col))

    def explode_indices(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    return (
        with_tile(
            left, left_id, hash_to_index("_rows", left_id), explode_indices("_columns")
        ),
        with_tile(
            right,
            right_id,
            explode_indices("_rows"),
            hash_to_index("_columns", right_id),
        ),
    )


def join_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join the outputs of ``assign_tiles``, giving the same rows as an inner join on ``keys``."""
    join_keys = [*keys, "tile"]
    # An explicit partition count stops adaptive execution coalescing small inputs into one task.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = left.repartition(num_partitions, *join_keys)
    right = right.repartition(num_partitions, *join_keys)
    return left.hint("merge").join(right, join_keys)
