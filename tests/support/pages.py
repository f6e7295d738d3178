"""Builders for result pages and popovers, and a slow DOM-based reference parser for them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from html.parser import HTMLParser

STAR_LABELS = ("5 star", "4 star", "3 star", "2 star", "1 star")
NULL_HISTOGRAM = "{5: 'null', 4: 'null', 3: 'null', 2: 'null', 1: 'null'}"


def make_card_html(
    title: str = "Zenko Kettle", price: str = "1,499", extra: str = ""
) -> str:
    """Build the HTML for a product card with a title and a price."""
    return (
        '<div data-cy="asin-faceout-container">'
        f'<div data-cy="title-recipe"><h2><span>{title}</span></h2></div>'
        f'<span class="a-price-whole">{price}</span>{extra}</div>'
    )


def make_popover_html(
    percentages: Sequence[str], labels: Sequence[str] = STAR_LABELS, style: str = ""
) -> str:
    """Build the HTML for a rating popover with one histogram entry per percentage."""
    entries = "".join(
        f'<li><div class="a-text-left">{label}</div><div class="a-text-right">{pct}</div></li>'
        for label, pct in zip(labels, percentages)
    )
    return f'<div class="a-popover" style="{style}"><ul id="histogramTable">{entries}</ul></div>'


def make_page_fetch(page_id: int, html: str | None, **changes: object) -> dict:
    """Build a ``result_pages`` row with the given column overrides."""
    return {
        "page_id": page_id,
        "run_ended_at": datetime(2025, 1, 6, 10),
        "category": "Kettle",
        "page_no": 1,
        "fetched_at": datetime(2025, 1, 6, 9),
        "html": html,
        **changes,
    }


def make_popover_capture(
    page_id: int, card_no: int, html: str | None, **changes: object
) -> dict:
    """Build a ``rating_popovers`` row with the given column overrides."""
    card_key = {"page_id": page_id, "card_no": card_no}
    return {
        **card_key,
        "captured_at": datetime(2025, 1, 6, 9, 1),
        "html": html,
        **changes,
    }


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict[str, str]
    parent: Node | None
    children: list[Node | str] = field(default_factory=list)

    def descendants(self) -> Iterator[Node]:
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def ancestors(self) -> Iterator[Node]:
        if self.parent:
            yield self.parent
            yield from self.parent.ancestors()

    def has(self, classes: str, tag: str | None = None) -> bool:
        node_classes = self.attributes.get("class", "").split()
        return tag in (None, self.tag) and set(classes.split()) <= set(node_classes)

    def lies_in(self, data_cy: str) -> bool:
        return any(
            ancestor.attributes.get("data-cy") == data_cy
            for ancestor in self.ancestors()
        )

    def raw_text(self) -> str:
        return "".join(c if isinstance(c, str) else c.raw_text() for c in self.children)

    def text(self) -> str:
        return " ".join(self.raw_text().split())


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = self.current = Node("", {}, None)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("li", "p") and self.current.tag == tag:
            self.current = self.current.parent
        node = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.current.children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.current = node

    def handle_endtag(self, tag: str) -> None:
        for node in (self.current, *self.current.ancestors()):
            if node.tag == tag:
                self.current = node.parent
                return

    def handle_data(self, data: str) -> None:
        self.current.children.append(data)


def _parse_elements(html: str | None) -> Iterator[Node]:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root.descendants()


_FIELD_PREDICATES = {
    "title": lambda node: node.tag == "span"
    and any(
        ancestor.tag == "h2" and ancestor.lies_in("title-recipe")
        for ancestor in node.ancestors()
    ),
    "number_of_reviews": lambda node: node.has("a-size-base s-underline-text", "span")
    and node.parent.tag == "a"
    and node.parent.lies_in("reviews-block"),
    "rating": lambda node: node.has("a-popover-trigger a-declarative", "a"),
    "bought_last_month": lambda node: node.has("a-size-base a-color-secondary", "span")
    and node.lies_in("reviews-block"),
    "price_after_discount": lambda node: node.has("a-price-whole"),
    "mrp": lambda node: node.has("a-text-price"),
    "image_url": lambda node: node.tag == "img"
    and any(
        ancestor.has("a-section aok-relative s-image-fixed-height", "div")
        for ancestor in node.ancestors()
    ),
}


def extract_cards(html: str | None) -> list[dict]:
    """Extract the position and fields of each product card on a page."""

    def extract_field(card: Node, name: str) -> str | None:
        node = next(filter(_FIELD_PREDICATES[name], card.descendants()), None)
        if node is None:
            return "null"
        attribute = {"rating": "aria-label", "image_url": "src"}.get(name)
        return node.attributes.get(attribute) if attribute else node.text()

    cards = (
        n
        for n in _parse_elements(html)
        if n.attributes.get("data-cy") == "asin-faceout-container"
    )
    return [
        {
            "card_no": card_no,
            **{name: extract_field(card, name) for name in _FIELD_PREDICATES},
        }
        for card_no, card in enumerate(cards, start=1)
    ]


def extract_histogram(html: str | None) -> str:
    """Extract the rating histogram of the first visible popover as a dict literal string."""
    tables = [
        node
        for popover in _parse_elements(html)
        if popover.has("a-popover", "div")
        and "display: none" not in popover.attributes.get("style", "")
        for node in popover.descendants()
        if node.attributes.get("id") == "histogramTable"
    ]
    entries = [
        node for table in tables[:1] for node in table.descendants() if node.tag == "li"
    ]
    percentages = {}
    for entry in entries if len(entries) == 5 else ():
        labels = [
            node.text() for node in entry.descendants() if node.has("a-text-left")
        ]
        values = [
            node.text() for node in entry.descendants() if node.has("a-text-right")
        ]
        if labels and values:
            percentages[labels[0][:1]] = values[0]
    return (
        "{"
        + ", ".join(f"{star}: '{percentages.get(star, 'null')}'" for star in "54321")
        + "}"
    )
