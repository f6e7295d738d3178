"""Parse numbers from scraped text. Invalid or overflowing input returns null instead of raising.

There are two rule sets. The unprefixed functions implement the silver layer's rules. The
``legacy_`` functions clean the older single-category exports; the differences are intentional.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    when,
)

from shelflake.functions.text import MOJIBAKE_RUPEE, RUPEE, is_full_match

# ASCII digits with at most one decimal point: "9", "9.5", "9." and ".9".
DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
SIGNED_DECIMAL_PATTERN = rf"[+-]?{DECIMAL_PATTERN}"


def parse_decimal(text: Column, padding: str = r"\s") -> Column:
    """Parse text containing only a signed decimal and padding. The result may be infinite."""
    is_valid = is_full_match(text, f"{padding}*+{SIGNED_DECIMAL_PATTERN}{padding}*+")
    return when(is_valid, text.try_cast("double"))


def review_count(text: Column, data_type: str = "int") -> Column:
    """Parse a count with thousands separators, such as ``1,332``, truncating any fraction."""
    cleaned = replace(text, lit(","))
    integer_part = when(is_full_match(cleaned, "[0-9]++"), cleaned).when(
        is_full_match(cleaned, rf"\s*+{SIGNED_DECIMAL_PATTERN}\s*+"),
        # Keep the sign and integer digits, adding a leading zero to handle input like ".9".
        regexp_replace(cleaned, r"(?s)\A\s*+([+-]?)([0-9]*+).*+", r"$1\0$2"),
    )
    return integer_part.try_cast(data_type)


def bought_count(text: Column) -> Column:
    """Parse purchases from ``2.5K+ bought`` (2500), or else the first integer (``300+ bought``)."""
    thousands_pattern = r"(?<![0-9])([0-9]++)\.?+([0-9]*+)K"
    scaled = when(
        text.contains("K") & text.rlike(thousands_pattern),
        _multiply_by_thousand(text, thousands_pattern),
    )
    digits = scaled.otherwise(regexp_extract(text, "[0-9]+", 0))
    return nullif(digits, lit("")).try_cast("int")


def rating_value(text: Column) -> Column:
    """Parse the first number in text like ``4.25 out of 5 stars``, rounded half up to one place."""
    # Digits past the second decimal place cannot affect rounding, except via floating-point error.
    return F.round(
        _cast_unsigned(regexp_extract(text, r"[0-9]+(?:\.[0-9]{1,2})?", 0), "double"), 1
    )


def money(text: Column, data_type: str = "float") -> Column:
    """Parse an amount from only its digits and dots: ``₹1,03,490`` parses, ``M.R.P.: ₹999`` does not."""
    return _cast_unsigned(regexp_replace(text, "[^0-9.]+", ""), data_type)


def legacy_money(text: Column) -> Column:
    """Parse an amount after stripping only commas and rupee signs, including their mojibake."""
    amount = parse_decimal(regexp_replace(text, f"{MOJIBAKE_RUPEE}|{RUPEE}|,", ""))
    return when(F.abs(amount) < math.inf, amount)


def legacy_rating(text: Column) -> Column:
    """Parse the first run of digits and dots, unrounded. ``Approx. 4`` matches only the dot."""
    return _cast_unsigned(regexp_extract(text, "[0-9.]+", 0), "double")


def legacy_bought_count(text: Column) -> Column:
    """Parse the leading number, times 1000 if followed by ``k`` or ``K``; default to 0."""
    thousands_pattern = r"\A\s*+([0-9]++)(?:\.([0-9]++))?[kK]"
    unscaled = concat(lit("0"), regexp_extract(text, r"\A\s*+([0-9]++)", 1))
    scaled = when(
        text.rlike(thousands_pattern), _multiply_by_thousand(text, thousands_pattern)
    )
    return coalesce(scaled, unscaled, lit("0")).try_cast("bigint")


def _cast_unsigned(digits: Column, data_type: str) -> Column:
    """Cast a string of digits and dots to a floating-point type, returning null on overflow.

    Empty strings are common and are converted to null first, because a failing cast is slow.
    """
    number = nullif(digits, lit("")).try_cast(data_type)
    return nullif(number, lit(math.inf).cast(data_type))


def _multiply_by_thousand(text: Column, pattern: str) -> Column:
    """Shift the decimal point three places as a string; in floating point, 2.01 * 1000 < 2010."""
    integer_part, fraction = (regexp_extract(text, pattern, group) for group in (1, 2))
    return concat(integer_part, rpad(fraction, 3, "0"))
