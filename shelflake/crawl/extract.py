"""Extract product cards and star histograms from stored HTML.

Each document is parsed once, in the task that scans it; only extracted fields are shuffled. Python
workers receive batches of about 1 MB, so their memory use is independent of a task's input size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode_outer
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from shelflake.functions.stars import format_histogram
from shelflake.schemas import MISSING_VALUE, STARS
from shelflake.session import SMALL_ARROW_BATCH_SETTINGS, session_settings
from shelflake.sources.html import Element, Selectors
from shelflake.sources.scratch import materialize

# CSS selectors for a product card and for each field within it.
CARD = '[data-cy="asin-faceout-container"]'
CARD_FIELDS = {
    "title": '[data-cy="title-recipe"] h2 span',
    "number_of_reviews": '[data-cy="reviews-block"] a > span.a-size-base.s-underline-text',
    "rating": "a.a-popover-trigger.a-declarative",
    "bought_last_month": '[data-cy="reviews-block"] span.a-size-base.a-color-secondary',
    "price_after_discount": ".a-price-whole",
    "mrp": ".a-text-price",
    "image_url": "div.a-section.aok-relative.s-image-fixed-height img",
}
# Fields extracted from an HTML attribute. All other fields use the element's text.
FIELD_ATTRIBUTES = {"rating": "aria-label", "image_url": "src"}

# CSS selectors for the rating popover, and the style that hides a stale one from an earlier click.
POPOVER_PARTS = {
    "popover": "div.a-popover",
    "histogram": "#histogramTable",
    "entry": "li",
    "label": ".a-text-left",
    "share": ".a-text-right",
}
HIDDEN_STYLE = "display: none"

Matches = Mapping[str, list[Element]]


def page_cards(pages: DataFrame) -> DataFrame:
    """Return one row per product card: non-HTML page columns, 1-based ``card_no`` and card fields.

    A field is the missing-value marker if its element is absent, and null if the element lacks the
    expected attribute.
    """
    return explode_cards(with_cards(pages))


def with_cards(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with ``cards``, an array of card structs in page order."""
    card_schema = StructType([StructField(name, StringType()) for name in CARD_FIELDS])
    cards = _extract_from_html(
        {"card": CARD, **CARD_FIELDS}, _parse_cards, ArrayType(card_schema)
    )
    return materialize_in_small_batches(pages.withColumn("cards", cards).drop("html"))


def explode_cards(pages: DataFrame) -> DataFrame:
    """Explode the ``cards`` array into one row per card."""
    page_columns = [name for name in pages.columns if name != "cards"]
    cards = pages.select(
        *page_columns, posexplode_outer("cards").alias("place", "card")
    )
    return cards.where("place IS NOT NULL").selectExpr(
        *page_columns, "place + 1 AS card_no", "card.*"
    )


def card_count() -> Column:
    """Count the cards in ``html``, or 0 if it is null; see ``materialize_in_small_batches``."""
    return _extract_from_html(
        {"card": CARD}, lambda found: len(found["card"]), IntegerType()
    )


def with_histogram(popovers: DataFrame) -> DataFrame:
    """Replace each popover's ``html`` by ``star_rating_percentage``, its histogram as text."""
    shares = _extract_from_html(
        POPOVER_PARTS, _parse_histogram, ArrayType(StringType())
    )
    parsed = popovers.withColumn("html", shares)
    parsed = parsed.withColumn("star_rating_percentage", format_histogram(col("html")))
    return materialize_in_small_batches(parsed.drop("html"))


def card_histograms(popovers: DataFrame) -> DataFrame:
    """Return star histograms by ``page_id`` and ``card_no``, deduplicating repeated captures."""
    return with_histogram(popovers.select("page_id", "card_no", "html")).distinct()


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize rows extracted from HTML using small Arrow batches.

    The batch size is a session setting, so it applies only to work executed within this call.
    Streaming DataFrames are returned unchanged; the code that starts the query must configure it.
    """
    if df.isStreaming:
        return df
    with session_settings(df.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
        return materialize(df)


def _extract_from_html(
    selectors: Mapping[str, str],
    parse: Callable[[Matches], object],
    return_type: DataType,
) -> Column:
    arrow_type = to_arrow_type(return_type)

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Selectors(selectors)
        for documents in batches:
            # Blocked pages and repeated captures are duplicates, so parse each only once per batch.
            encoded = documents.dictionary_encode(null_encoding="encode")
            results = [parse(matcher.find(html.as_py())) for html in encoded.dictionary]
            yield pa.array(results, arrow_type).take(encoded.indices)

    return arrow_udf(extract, return_type)("html")


def _parse_cards(found: Matches) -> list[dict[str, str | None]]:
    return [
        {
            name: _extract_field_value(name, card.holds(found[name]))
            for name in CARD_FIELDS
        }
        for card in found["card"]
    ]


def _extract_field_value(name: str, elements: list[Element]) -> str | None:
    if not elements:
        return MISSING_VALUE
    attribute = FIELD_ATTRIBUTES.get(name)
    return elements[0].attributes.get(attribute) if attribute else elements[0].text


def _parse_histogram(found: Matches) -> list[str | None] | None:
    histograms = [
        histogram
        for popover in found["popover"]
        if HIDDEN_STYLE not in popover.attributes.get("style", "")
        for histogram in popover.holds(found["histogram"])
    ]
    entries = histograms[0].holds(found["entry"]) if histograms else []
    if len(entries) != len(STARS):
        return None
    parts = (
        (entry.holds(found["label"]), entry.holds(found["share"])) for entry in entries
    )
    share_by_star = {
        labels[0].text[:1]: shares[0].text
        for labels, shares in parts
        if labels and shares
    }
    return [share_by_star.get(str(star)) for star in STARS]
