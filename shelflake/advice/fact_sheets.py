"""Text templates and formatting for the assistant's product fact sheets."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    format_number,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    transform,
    trim,
    when,
)

from shelflake.functions.specs import specifications

# Templates in output order. A sentence is omitted if any of its placeholder values is null.
SENTENCE_TEMPLATES = (
    "{title}. Category: {category}.",
    "Specifications: {specs}.",
    "Price on {last_seen}: ₹{price}.",
    "{verdict}",
    "List price ₹{mrp}, so {percent_off}% off.",
    "Its price has ranged from ₹{lowest_price} to ₹{highest_price}.",
    "Rated {rating} of 5 in {reviews} reviews.",
    "{positive_percentage}% gave four or five stars.",
    "{critical_percentage}% gave one or two.",
    "Bought at least {bought} times in the month before.",
    "{delisted}",
)
VERDICT_TEMPLATES = {
    "new": "It has no earlier price to compare with.",
    "record_low": "That is its lowest price so far.",
    "equal_low": "That matches its lowest price so far.",
    "seen_cheaper": "It has been cheaper.",
}
DELISTED_MESSAGE = "It was not found in the newest crawl."

_INTEGER_COLUMNS = (
    "price",
    "mrp",
    "highest_price",
    "reviews",
    "positive_percentage",
    "critical_percentage",
    "bought",
)


def fact_sheet() -> Column:
    """Render a plain-text fact sheet from the typed columns of an assistant mart row."""
    values = _format_template_values()

    def render_template(template: str) -> Column:
        parts = enumerate(re.split(r"\{(\w+)\}", template))
        return concat(
            *(values[part] if index % 2 else lit(part) for index, part in parts)
        )

    return concat_ws(" ", *map(render_template, SENTENCE_TEMPLATES))


def format_specs(title: Column) -> Column:
    """Format a title's sizes and capacities, e.g. ``1.5 l, 750 w``; return null if it has none."""

    def format_spec(spec: Column) -> Column:
        amount = regexp_replace(spec["amount"].cast("string"), r"\.0$", "")
        return concat_ws(" ", amount, spec["unit"])

    return nullif(
        array_join(transform(specifications(title), format_spec), ", "), lit("")
    )


def _format_template_values() -> dict[str, Column]:
    verdicts = map_from_arrays(
        lit(list(VERDICT_TEMPLATES)), lit(list(VERDICT_TEMPLATES.values()))
    )
    has_price_changed = col("lowest_price") < col("highest_price")
    return {
        **{
            name: trim(regexp_replace(name, r"(?U)\s+", " "))
            for name in ("title", "category")
        },
        **{name: format_number(name, 0) for name in _INTEGER_COLUMNS},
        **{name: col(name) for name in ("specs", "last_seen", "rating")},
        "verdict": verdicts[col("price_verdict")],
        "percent_off": format_number(col("discount") * 100, 0),
        "lowest_price": when(has_price_changed, format_number("lowest_price", 0)),
        "delisted": when(~col("is_current"), DELISTED_MESSAGE),
    }
