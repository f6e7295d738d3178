"""Format and parse star histograms, serialized as Python dicts: ``{5: '61%', ..., 1: '6%'}``.

Keys may be numeric or quoted and appear in any order; a duplicate key takes its last value. Parsing
rewrites the text as five lines, in descending star order, and then splits it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from shelflake.schemas import MISSING_VALUE, STARS

_HISTOGRAM_TEMPLATE = "{" + ", ".join(f"{star}: '%s'" for star in STARS) + "}"
EMPTY_HISTOGRAM = _HISTOGRAM_TEMPLATE % ((MISSING_VALUE,) * len(STARS))

# The shop rounds each percentage, so a valid histogram sums to approximately 100.
PLAUSIBLE_SUM_RANGE = (97, 103)

# Matches a complete histogram in the crawler's exact format, which covers nearly every row.
_CRAWLER_FORMAT = (
    r"\A\{" + ", ".join(f"{star}: '[0-9]{{1,3}}+%'" for star in STARS) + r"\}\z"
)

# Matches any flat dict of strings, numbers and constants, with one capture group per star.
_QUOTED = r"""'(?:[^'\\\r\n]++|\\.)*+'|"(?:[^"\\\r\n]++|\\.)*+\""""
_NUMBER = r"[+-]?(?:[0-9]++\.[0-9]*+|\.[0-9]++|0++|[1-9][0-9]*+)(?:[eE][+-]?[0-9]++)?"
_LITERAL = rf"(?>{_QUOTED}|{_NUMBER}|None|True|False)"
_STAR_ENTRIES = (
    rf"""(?:{star}|'{star}'|"{star}")\s*+:\s*+({_LITERAL})""" for star in STARS
)
_ENTRY = "|".join([*_STAR_ENTRIES, rf"{_LITERAL}\s*+:\s*+{_LITERAL}"])
_ENTRY_SEPARATOR = r"\s*+(?:,\s*+|(?=.\s*+\z))"
_DICTIONARY = rf"\A\s*+\{{\s*+(?:(?:{_ENTRY}){_ENTRY_SEPARATOR})*+\}}\s*+\z"

_QUOTES = r"""(?md)^['"]|['"]$"""
_MISSING_VALUE = rf"""None|['"]{MISSING_VALUE}['"]"""
# Matches a decimal that fits in a 32-bit float.
_SHARE = r"""['"]?[ \t]*+[+-]?(?=\.?[0-9])0*+[0-9]{0,38}+(?:\.[0-9]*+)?[ \t]*+['"]?"""
_UNPARSABLE_LINE = rf"(?md)^(?!(?:{_SHARE}|{_MISSING_VALUE})$).++"


def format_histogram(values: Column) -> Column:
    """Serialize an array of five values, in descending star order, as a dict literal.

    Null elements become the missing-value marker, as do all five values if the array is null.
    """
    filled = [
        coalesce(get(values, index), lit(MISSING_VALUE)) for index in range(len(STARS))
    ]
    return format_string(_HISTOGRAM_TEMPLATE, *filled)


def histogram_values(text: Column) -> Column:
    """Extract the five raw string values, with null for absent keys. Return null if malformed."""
    fallback_values = transform(
        split(_extract_literal_lines(text), "\n"),
        lambda value: when(~value.isin("", "None"), regexp_replace(value, _QUOTES, "")),
    )
    crawler_values = array(
        *(concat(digits, lit("%")) for digits in _extract_crawler_percentages(text))
    )
    return when(text.rlike(_CRAWLER_FORMAT), crawler_values).otherwise(fallback_values)


def histogram_shares(text: Column) -> Column:
    """Parse the five percentages as floats: null for a missing value, NaN for an unparsable one.

    Return a null array if the text is malformed or equals ``EMPTY_HISTOGRAM``.
    """
    lines = regexp_replace(
        replace(_extract_literal_lines(text), lit("%")), _UNPARSABLE_LINE, "NaN"
    )
    cleaned_lines = regexp_replace(lines, f"(?md)^(?:{_MISSING_VALUE})$|{_QUOTES}", "")
    crawler_shares = when(
        text.rlike(_CRAWLER_FORMAT), array(*_extract_crawler_percentages(text))
    )
    shares = crawler_shares.when(text != EMPTY_HISTOGRAM, split(cleaned_lines, "\n"))
    return shares.try_cast("array<float>")


def _extract_crawler_percentages(text: Column) -> list[Column]:
    return [
        substring_index(substring_index(text, "%", position), "'", -1)
        for position in range(1, len(STARS) + 1)
    ]


def _extract_literal_lines(text: Column) -> Column:
    lines = regexp_replace(text, _DICTIONARY, "$1\n$2\n$3\n$4\n$5")
    return when(text.rlike(_DICTIONARY), lines)
