"""Date and time expressions. Crawl times have no time zone, so none uses the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    extract,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    substring,
    substring_index,
    translate,
    trunc,
    unix_date,
    year,
)

from shelflake.functions.text import is_full_match

# Matches yyyy-MM-dd HH:mm:ss with a valid time of day; the date part is validated by casting.
RUN_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def parse_run_date(run_timestamp: Column) -> Column:
    """Parse the date part of a run timestamp, returning null if it is invalid."""
    return substring(run_timestamp, 1, len("yyyy-MM-dd")).try_cast("date")


def is_run_timestamp(text: Column) -> Column:
    """Return whether the text is exactly a valid ``yyyy-MM-dd HH:mm:ss`` timestamp; never null."""
    return (
        text.isNotNull()
        & is_full_match(text, RUN_TIMESTAMP_PATTERN)
        & parse_run_date(text).isNotNull()
    )


def format_run_timestamp(moment: Column) -> Column:
    """Format a run's end time as ``yyyy-MM-dd HH:mm:ss``, the format stored in its records."""
    return substring_index(moment.cast("string"), ".", 1)


def run_file_name(run_timestamp: Column) -> Column:
    """Build a run's CSV file name, ``yyyyMMdd_HHmmss.csv``."""
    return concat(translate(run_timestamp, " -:", "_"), lit(".csv"))


def month_start(day: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(day.cast("date"), "month")


def month_index(day: Column) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return year(day) * 12 + month(day)


def hour_start(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    day = moment.cast("date")
    zero = lit(0)
    return make_timestamp_ntz(
        year(day), month(day), F.day(day), hour(moment), zero, zero
    )


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch, unaffected by DST."""
    days = unix_date(moment.cast("date")).cast("bigint")
    minutes = (days * 24 + hour(moment)) * 60 + minute(moment)
    return minutes * 60_000_000 + (extract(lit("second"), moment) * 1_000_000).cast(
        "bigint"
    )
