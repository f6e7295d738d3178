"""Split CSV text into records and fields.

Spark's CSV source applies one header to all files in a scan, fails the scan on a header mismatch
and does not expose a record's field count. Landing files each have their own header and must be
validated individually, so they are read in record-aligned chunks and split with these expressions.

The dialect matches the crawler's: comma delimiters, LF or CRLF, quotes escaped by doubling and
literal backslashes. An unclosed quote extends to the end of the text. All regex repetition is
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_PART = rf'(?:"{_QUOTED_CONTENT}"?+)?+'
_FIELD = rf"{_QUOTED_PART}(?:[^,\r\n]++|\r(?!\n|\z))*+"
# A record cannot start at a byte-order mark or on a blank line.
_RECORD = rf"(?!\A\uFEFF|\r?(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"

_TERMINATED_LINE = rf"{_QUOTED_PART}[^,\n]*+(?:,{_QUOTED_PART}[^,\n]*+)*+\n"
_TERMINATED_LINES = re.compile(rf"(?:{_TERMINATED_LINE})*+".encode())
_TERMINATED_HEADER = re.compile(
    rf"(?:\xef\xbb\xbf)?+(?:\r?\n)*+{_TERMINATED_LINE}".encode()
)


def iter_csv_chunks(read: Callable[[int], bytes], chunk_size: int) -> Iterator[bytes]:
    """Yield one or more chunks of about ``chunk_size`` bytes from a CSV file.

    Each chunk contains the header and complete records. A chunk is much larger than ``chunk_size``
    only when a single record exceeds that size.
    """
    header_bytes, buffer = b"", read(chunk_size)
    while block := read(max(chunk_size, len(buffer) // 2)):
        if not header_bytes and (header_match := _TERMINATED_HEADER.match(buffer)):
            header_bytes = header_match[0]
            buffer = buffer[header_match.end() :]
        if header_bytes and (end := _TERMINATED_LINES.match(buffer).end()):
            yield header_bytes + buffer[:end]
            buffer = buffer[end:]
        buffer += block
    yield header_bytes + buffer


def records(text: Column) -> Column:
    """Split CSV text into an array of record strings, starting with the header."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def header(text: Column) -> Column:
    """Return the fields of the first record, or null if there are no records."""
    return fields(regexp_substr(text, lit(_RECORD)))


def fields(record: Column) -> Column:
    """Split a record into unquoted fields, preserving whitespace and empty strings."""
    comma_prefixed = concat(lit(","), record)
    raw_fields = regexp_extract_all(comma_prefixed, lit(f",({_QUOTED_PART}[^,]*+)"), 1)
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*+)'
    content, suffix = (regexp_extract(field, pattern, group) for group in (1, 2))
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    # Fast path: most quoted fields have no embedded quotes and need no regex.
    stripped = replace(field, lit('"'))
    is_simple = octet_length(field) - octet_length(stripped) <= 2
    return (
        when(~field.startswith('"'), field)
        .when(is_simple, stripped)
        .otherwise(unquoted)
    )
