"""Helpers for adding and reshaping columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, collect_list, inline, lit, sort_array, struct


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even if downstream filters reference them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    re-evaluates any regular expressions in it. The single-row generator used here blocks predicate
    pushdown while preserving whole-stage codegen.
    """
    return rows.select("*", inline(array(_named_struct(columns))))


def explode_labelled_rows(
    label_column: str, rows: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Generate one row per entry, with its key in ``label_column`` followed by its columns."""
    structs = [
        _named_struct({label_column: lit(key), **columns})
        for key, columns in rows.items()
    ]
    return inline(array(*structs))


def collect_sorted_structs(*fields: Column | str) -> Column:
    """Aggregate a group into a sorted array of structs. Use only for groups of bounded size."""
    return sort_array(collect_list(struct(*fields)))


def _named_struct(columns: Mapping[str, Column]) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items()))
