"""Bronze: unmodified raw records, with the date of the crawl run that produced them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelflake.functions.dates import is_run_timestamp, parse_run_date
from shelflake.schemas import RAW_COLUMNS, require_columns


def to_bronze(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``scrape_date`` and drop records with an invalid run timestamp.

    ``keep`` names extra columns to pass through, such as a record's source file. Raises
    ``ValueError`` if a required raw column is missing.
    """
    require_columns(raw, RAW_COLUMNS)
    run_timestamp = col("run_timestamp")
    return raw.filter(is_run_timestamp(run_timestamp)).select(
        *keep, *RAW_COLUMNS, parse_run_date(run_timestamp).alias("scrape_date")
    )
