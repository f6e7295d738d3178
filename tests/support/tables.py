"""Build input tables from Python dicts. All products and shoppers are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.plans.bronze import to_bronze
from shelflake.plans.legacy import EXPORT_COLUMNS
from shelflake.plans.silver import to_silver
from shelflake.schemas import RAW_COLUMNS, RAW_HEADERS

TEXT = pa.string()
TIME = pa.timestamp("us")
DATE = pa.date32()
INT = pa.int32()
BIGINT = pa.int64()
DOUBLE = pa.float64()

INPUT_SCHEMAS = {
    "raw_listings": {
        "source_file": TEXT,
        "arrived_at": TIME,
        **dict.fromkeys(RAW_COLUMNS, TEXT),
    },
    "legacy_listings": dict.fromkeys(("export_file", *EXPORT_COLUMNS), TEXT),
    "landing_files": {"file_path": TEXT, "modified_at": TIME, "file_text": TEXT},
    "ingest_ledger": {"file_path": TEXT},
    "layer_marks": {"layer": TEXT, "last_date": DATE},
    "crawl_categories": {"category": TEXT},
    "result_pages": {
        "page_id": BIGINT,
        "run_ended_at": TIME,
        "category": TEXT,
        "page_no": INT,
        "fetched_at": TIME,
        "html": TEXT,
    },
    "rating_popovers": {
        "page_id": BIGINT,
        "card_no": INT,
        "captured_at": TIME,
        "html": TEXT,
    },
    "shopper_requests": {
        "request_id": BIGINT,
        "requested_at": TIME,
        "category": TEXT,
        "budget": DOUBLE,
        "min_rating": DOUBLE,
        "keywords": TEXT,
    },
}
OFFER_SCHEMA = {
    "category": TEXT,
    "title": TEXT,
    "scrape_month": DATE,
    "price": DOUBLE,
    "mrp": DOUBLE,
    "reviews": INT,
    "rating": DOUBLE,
    "bought": INT,
}

Rows = Iterable[Mapping[str, object]]


def make_listing(**changes: object) -> dict:
    """Build a valid raw listing with the given column overrides."""
    return {
        "source_file": "archive/20250106_100000.csv",
        "arrived_at": datetime(2025, 1, 6, 11),
        "title": "Zenko Aria KT100 1.5 L Kettle (Black)",
        "number_of_reviews": "1,332",
        "rating": "4.1 out of 5 stars, see details",
        "bought_last_month": "300+ bought last month",
        "price_after_discount": "1,499",
        "mrp": "₹1,999",
        "image_url": "https://img.example.com/i/kettle.jpg",
        "star_rating_percentage": "{5: '55%', 4: '23%', 3: '9%', 2: '4%', 1: '9%'}",
        "category": "Kettle",
        "product_id": "1",
        "run_timestamp": "2025-01-06 10:00:00",
        **changes,
    }


def offer(title: str, **changes: object) -> dict:
    """Build a monthly offer with the given column overrides."""
    return {
        "category": "Kettle",
        "title": title,
        "scrape_month": date(2025, 1, 1),
        "price": 1499.0,
        "mrp": 1999.0,
        "reviews": 100,
        "rating": 4.0,
        "bought": 50,
        **changes,
    }


def make_request(request_id: int, **changes: object) -> dict:
    """Build a shopper request that filters only by category, with the given column overrides."""
    base = {
        "request_id": request_id,
        "requested_at": datetime(2025, 1, 1),
        "category": "Kettle",
    }
    return {**base, "budget": None, "min_rating": None, "keywords": None, **changes}


def make_csv_text(
    records: Rows, columns: Sequence[str] = RAW_COLUMNS, line_ending: str = "\n"
) -> str:
    """Serialize raw records in the CSV format written by a crawl run."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_ending)
    writer.writerow(RAW_HEADERS[name] for name in columns)
    writer.writerows([record[name] for name in columns] for record in records)
    return buffer.getvalue()


def make_df(
    spark: SparkSession, schema: Mapping[str, pa.DataType], rows: Rows
) -> DataFrame:
    """Create a DataFrame from rows with the given schema."""
    table = pa.Table.from_pylist(list(rows), pa.schema(schema))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_raw_df(spark: SparkSession, records: Rows) -> DataFrame:
    """Create a DataFrame of raw listings."""
    return make_df(spark, INPUT_SCHEMAS["raw_listings"], records)


def make_silver_df(spark: SparkSession, records: Rows) -> DataFrame:
    """Run raw records through the bronze and silver transformations."""
    return to_silver(to_bronze(make_raw_df(spark, records)))


def write_table(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows of the named input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(INPUT_SCHEMAS[table_name])), path
    )


def write_inputs(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table_name in INPUT_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(data_dir)


def read_input(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read an input table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
