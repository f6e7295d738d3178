"""Audit landing files before ingestion. Each audit takes ``file_path`` and ``file_text`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    isnull,
    lit,
    nullif,
    octet_length,
    posexplode,
    sha2,
    struct,
    when,
)

from shelflake.functions import csv_text
from shelflake.functions.dates import is_run_timestamp
from shelflake.functions.numbers import SIGNED_DECIMAL_PATTERN
from shelflake.functions.text import is_missing, is_full_match
from shelflake.operators.lookup import attach
from shelflake.operators.running import with_offset
from shelflake.schemas import RAW_HEADERS
from shelflake.sources.landing import (
    header_status,
    is_landing_csv,
    parse_raw_records,
    with_header,
)
from shelflake.sources.scratch import materialize

# Ordered from narrowest to widest: each type can hold the values of those before it.
INFERRED_TYPES = ("empty", "bigint", "double", "string")


def diff_against_ledger(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each path as ``new``, ``loaded`` or ``gone``, and assign new files a load order."""
    csv_files = files.filter(is_landing_csv(col("file_path")))
    file_sizes = csv_files.select(
        "file_path", octet_length("file_text").cast("bigint").alias("size_bytes")
    )
    ledger_paths = ledger.select("file_path", lit(True).alias("listed"))
    status = (
        when(isnull("size_bytes"), "gone")
        .when(col("listed"), "loaded")
        .otherwise("new")
    )
    paths = file_sizes.join(ledger_paths, "file_path", "full").select(
        "file_path", status.alias("status"), "size_bytes"
    )
    is_new = col("status") == "new"
    numbered = with_offset(paths, [], ["file_path"], is_new.cast("int"))
    return numbered.select(
        *paths.columns, when(is_new, col("offset") + 1).alias("load_order")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Validate each file's name and header, count its records, and map duplicates to originals.

    Duplicates are detected by digest, so file contents are never shuffled.
    """
    is_eligible = is_landing_csv(col("file_path"))
    status = when(is_eligible, header_status()).otherwise("ignored")
    is_ok = col("status") == "ok"
    file_statuses = materialize(
        with_header(files).select(
            "file_path",
            "modified_at",
            status.alias("status"),
            sha2("file_text", 256).alias("digest"),
        )
    )
    earliest_path = F.min(struct("modified_at", "file_path"))["file_path"]
    originals = (
        file_statuses.filter(is_ok)
        .groupBy("digest")
        .agg(earliest_path.alias("original"), F.count("*").alias("files"))
        .filter("files > 1")
    )
    count_aggs = {
        "records": F.count("*"),
        "ragged_records": count_if(col("field_count") != len(RAW_HEADERS)),
        "loadable_records": count_if(is_run_timestamp(col("run_timestamp"))),
    }
    record_counts = (
        parse_raw_records(with_header(files.filter(is_eligible)))
        .groupBy("file_path")
        .agg(*(count.alias(name) for name, count in count_aggs.items()))
    )
    return (
        attach(file_statuses, originals, ["digest"], spread_by="file_path", how="left")
        .join(record_counts, "file_path", "left")
        .select(
            "file_path",
            "status",
            *(when(is_ok, coalesce(name, lit(0))).alias(name) for name in count_aggs),
            when(is_ok, nullif("original", "file_path")).alias("copy_of"),
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, regardless of its header."""
    records = with_header(files.filter(is_landing_csv(col("file_path")))).select(
        "file_path",
        "header",
        posexplode(csv_text.records(col("file_text"))).alias("line", "record"),
    )
    # Keep the header row so that header-only files still report their columns.
    cells = records.withColumn("fields", csv_text.fields(col("record"))).select(
        "file_path",
        "line",
        "fields",
        posexplode("header").alias("place", "column_name"),
    )
    cell_type = when(col("line") > 0, _narrowest_type(get("fields", col("place"))))
    widest_type = coalesce(F.max("type"), lit(0))
    return (
        cells.withColumn("type", cell_type)
        .groupBy("file_path", (col("place") + 1).alias("column_no"), "column_name")
        .agg(
            get(lit(list(INFERRED_TYPES)), widest_type).alias("inferred_type"),
            count_if(col("type") > 0).alias("value_count"),
            count_if(col("type") == 0).alias("missing_count"),
        )
    )


def _narrowest_type(value: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the first type that can hold the value."""
    return (
        when(is_missing(value) | (value == ""), 0)
        .when(
            is_full_match(value, " *[+-]?[0-9]+ *")
            & value.try_cast("bigint").isNotNull(),
            1,
        )
        .when(
            is_full_match(value, f" *{SIGNED_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)? *"), 2
        )
        .otherwise(3)
    )
