"""Extract sizes and capacities, such as ``1.5 L`` or ``5000mAh``, from product titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

UNITS = ("cm", "inch", "l", "w", "mah", "gb", "kg", "hz", "hours")

# The number must not be a suffix of a model code or longer number, and the unit must end the word.
_SPEC_PATTERN = rf"(?<![A-Za-z0-9.,])([0-9]++(?:\.[0-9]++)?) ?((?i:{'|'.join(UNITS)}))(?![A-Za-z0-9])"


def specifications(title: Column) -> Column:
    """Extract an array of ``(unit, amount)`` in title order, keeping the first amount per unit."""
    specs = transform(
        regexp_extract_all(title, lit(_SPEC_PATTERN), 0), first_specification
    )

    def append_if_new_unit(acc: Column, spec: Column) -> Column:
        is_duplicate = array_contains(acc["unit"], spec["unit"])
        return when(is_duplicate, acc).otherwise(array_append(acc, spec))

    return aggregate(
        specs,
        array().cast("array<struct<unit string, amount double>>"),
        append_if_new_unit,
    )


def first_specification(title: Column) -> Column:
    """Extract the first ``(unit, amount)``, or an empty unit and null amount if nothing matches."""
    amount, unit = (regexp_extract(title, _SPEC_PATTERN, group) for group in (1, 2))
    number = nullif(amount, lit("")).cast("double")
    return struct(lower(unit).alias("unit"), number.alias("amount"))
