"""Missing-value handling, tokenization and name extraction for scraped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    url_decode,
    when,
)

from shelflake.schemas import MISSING_VALUE

RUPEE = "₹"
# The rupee sign's UTF-8 bytes, incorrectly decoded as Windows-1252.
MOJIBAKE_RUPEE = "â‚¹"

WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
SHORT_NAME_WORDS = 5


def is_missing(text: Column) -> Column:
    """Return whether the text is null or exactly equals the crawler's missing-value marker."""
    return text.isNull() | (text == MISSING_VALUE)


def without_marker(text: Column) -> Column:
    """Replace the missing-value marker with null."""
    return when(text != MISSING_VALUE, text)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def repair_rupee(text: Column) -> Column:
    """Restore rupee signs in text that was saved in the wrong encoding."""
    return replace(text, lit(MOJIBAKE_RUPEE), lit(RUPEE))


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def short_name(title: Column) -> Column:
    """Truncate the title at its fifth space to fit a dashboard label."""
    return substring_index(title, " ", SHORT_NAME_WORDS)


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters, marks and digits, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def words(text: Column) -> Column:
    """Return the distinct words in the text."""
    return array_distinct(tokenize_words(text))


def brand(title: Column) -> Column:
    """Return the title's first word in lowercase, or an empty string if it has no words."""
    return lower(regexp_extract(title, WORD_PATTERN, 0))
