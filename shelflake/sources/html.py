"""Find elements in stored HTML by CSS selector, in one linear pass and without building a tree.

Stored pages are not XML, so Spark's ``xpath`` functions cannot read them. This parser follows
browser rules for comments, scripts, void elements, and omitted or unmatched end tags. Selectors
may use a tag name, ``.class``, ``#id``, ``[name="value"]``, and the descendant and child
combinators.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence, Set
from html import unescape
from html.entities import html5
from operator import attrgetter
from typing import NamedTuple

# Element categories defined by the HTML standard's tree construction rules.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_TABLE_TAGS = {"caption", "table", "tbody", "td", "tfoot", "th", "thead", "tr"}
_SCOPE_TAGS = {"caption", "object", "table", "td", "th"}
_STRUCTURAL_TAGS = _BLOCK_TAGS | _TABLE_TAGS | _SCOPE_TAGS | {"button"}
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|template|noscript|iframe"

_TAG_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_TAG_ATTRIBUTES_PATTERN}>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(</?[a-z]{_TAG_ATTRIBUTES_PATTERN}>)"
    r"|<[a-z].*|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Unlike in HTML, tags inside svg and math can be self-closing.
_SELF_CLOSED = re.compile(
    rf"<(?:{_RAW_TEXT_TAG_PATTERN})(?=[\s/])[^<>]*+(?<=/)>", _MARKUP.flags
)
_FOREIGN_ROOT = re.compile(r"<(/?)(?:svg|math)(?=[\s>]).*(?<!/)>", _MARKUP.flags)
_TAG_NAME = re.compile(r"<(/?)([^\s/>]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#\w+;?|(\w+[;=]?))", re.ASCII)
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")
_SELECTOR_STEP = re.compile(r"( > | |\A)([^ ]+)")
_SELECTOR_PART = re.compile(r'[.#]?[\w-]+|\[[\w-]+="[^"]*"\]')

_MAX_CACHED_TAGS = 10_000
# A tag can contain an entire inline image, so the tag count alone does not bound cache memory.
_MAX_CACHED_CHARS = 1 << 20
_START_KEY = attrgetter("start")


class Element:
    """A matched element spanning the page's text segments from ``start`` to ``end`` (exclusive)."""

    def __init__(
        self, attributes: Mapping[str, str], texts: Sequence[str], start: int
    ) -> None:
        self.attributes = attributes
        self.start = start
        self.end = len(texts)
        self._texts = texts

    @property
    def text(self) -> str:
        """The text content, with entities decoded and whitespace collapsed and trimmed."""
        return " ".join(
            "".join(map(_decode_entities, self._texts[self.start : self.end])).split()
        )

    def holds(self, matches: list[Element]) -> list[Element]:
        """Filter a selector's matches to the descendants of this element."""
        first = bisect_right(matches, self.start, key=_START_KEY)
        return matches[first : bisect_left(matches, self.end, first, key=_START_KEY)]


class _Tag(NamedTuple):
    name: str
    is_start: bool
    attributes: Mapping[str, str]
    # Bitmask of the selector steps that the tag matches.
    steps: int
    # (names, scope boundaries) pairs: close the innermost matching open element if it is in scope.
    ends: Sequence[tuple[Set[str], Set[str]]]


class Selectors:
    """A set of named selectors, compiled to bitmasks with one bit per selector step."""

    def __init__(self, selectors: Mapping[str, str]) -> None:
        self.steps_after = {"": 0, " ": 0, " > ": 0}
        self.last_steps: dict[str, int] = {}
        self._demands: dict[int, set[str]] = {}
        self._seen: dict[str, _Tag] = {}
        self._seen_chars = 0
        for name, selector in selectors.items():
            for combinator, step in _SELECTOR_STEP.findall(selector):
                bit = 1 << len(self._demands)
                self._demands[bit] = set(_SELECTOR_PART.findall(step))
                self.steps_after[combinator] |= bit
                self.last_steps[name] = bit

    def find(self, html: str | None) -> dict[str, list[Element]]:
        """Return the matches for each selector, in document order."""
        tokens = _MARKUP.split(_strip_self_closed_tags(html or ""))
        state = _PageParseState(self, texts=tokens[::3])
        for position, raw_tag in enumerate(tokens[2::3], start=1):
            if raw_tag:
                state.visit(
                    self._seen.get(raw_tag) or self._read_tag(raw_tag), position
                )
        return state.found

    def _read_tag(self, raw_tag: str) -> _Tag:
        """Parse a tag and cache the result, since pages repeat the same few tags."""
        name_match = _TAG_NAME.match(raw_tag)
        name = name_match[2].lower()
        is_start = not name_match[1]
        attributes: dict[str, str] = {}
        for key, *values in _ATTRIBUTE.findall(raw_tag, name_match.end()):
            attributes.setdefault(key.lower(), _decode_attribute("".join(values)))
        simple_selectors = {name, f"#{attributes.get('id', '')}"}
        simple_selectors.update(
            f".{class_name}" for class_name in attributes.get("class", "").split()
        )
        simple_selectors.update(
            f'[{key}="{value}"]' for key, value in attributes.items()
        )
        steps = sum(
            bit
            for bit, required in self._demands.items()
            if required <= simple_selectors
        )
        closing_rules = (
            _start_tag_closing_rules(name) if is_start else _end_tag_closing_rules(name)
        )
        if len(self._seen) >= _MAX_CACHED_TAGS or self._seen_chars >= _MAX_CACHED_CHARS:
            self._seen.clear()
            self._seen_chars = 0
        self._seen_chars += len(raw_tag)
        tag = self._seen[raw_tag] = _Tag(
            name, is_start, attributes, steps, closing_rules
        )
        return tag


class _PageParseState:
    """Parser state for one page: the stack of open elements and the matches found so far."""

    def __init__(self, selectors: Selectors, texts: Sequence[str]) -> None:
        self.found: dict[str, list[Element]] = {
            name: [] for name in selectors.last_steps
        }
        self._texts = texts
        self._last_steps = selectors.last_steps
        self._any_last_step = sum(selectors.last_steps.values())
        first_steps, self._descendant, self._child = selectors.steps_after.values()
        # Stack entries: (tag, candidate descendant steps, candidate child steps, matched element).
        self._open: list[tuple[_Tag | None, int, int, Element | None]] = [
            (None, first_steps, 0, None)
        ]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._interrupted: dict[str, _Tag] = {}

    def visit(self, tag: _Tag, position: int) -> None:
        for names, boundaries in tag.ends:
            depth = self._innermost(names)
            if depth and (
                depth == len(self._open) - 1 or depth >= self._innermost(boundaries)
            ):
                self._end(depth, position)
        if self._interrupted and tag.name not in _STRUCTURAL_TAGS:
            # Formatting elements closed by an outer end tag are reopened at the next inline tag.
            self._interrupted.pop(tag.name, None)
            while tag.is_start and self._interrupted:
                self._start(self._interrupted.popitem()[1], position)
        if tag.is_start:
            self._start(tag, position)

    def _innermost(self, names: Set[str]) -> int:
        max_depth = 0
        for name in names:
            if (depth := self._depths[name][-1]) > max_depth:
                max_depth = depth
        return max_depth

    def _start(self, tag: _Tag, position: int) -> None:
        _, descendant_steps, child_steps, _ = self._open[-1]
        matched_steps = tag.steps & (descendant_steps | child_steps)
        element = None
        if matched_steps & self._any_last_step:
            element = Element(tag.attributes, self._texts, position)
            for name, bit in self._last_steps.items():
                if matched_steps & bit:
                    self.found[name].append(element)
        next_steps = matched_steps << 1
        self._depths[tag.name].append(len(self._open))
        descendant_steps |= next_steps & self._descendant
        self._open.append((tag, descendant_steps, next_steps & self._child, element))
        if tag.name in _VOID_TAGS:
            self._end(len(self._open) - 1, position)

    def _end(self, depth: int, position: int) -> None:
        while len(self._open) > depth:
            tag, _, _, element = self._open.pop()
            if element:
                element.end = position
            if self._depths[tag.name].pop() > depth and tag.name in _FORMATTING_TAGS:
                self._interrupted[tag.name] = tag


def _strip_self_closed_tags(html: str) -> str:
    """Drop tags like ``<title/>`` inside svg and math, which would consume the rest of the page."""
    if not _SELF_CLOSED.search(html):
        return html
    segments = []
    segment_start = 0
    position = 0
    depth = 0
    while (position := html.find("<", position)) >= 0:
        if depth and (self_closed := _SELF_CLOSED.match(html, position)):
            segments.append(html[segment_start:position])
            position = segment_start = self_closed.end()
        elif markup := _MARKUP.match(html, position):
            if root := _FOREIGN_ROOT.fullmatch(markup[0]):
                depth = max(depth - 1, 0) if root[1] else depth + 1
            position = markup.end()
        else:
            position += 1
    return "".join([*segments, html[segment_start:]])


def _decode_entities(text: str) -> str:
    """Decode entities, replacing overlong numeric ones to avoid Python's integer digit limit."""
    return unescape(_OVERLONG_ENTITY.sub("\ufffd", text)) if "&" in text else text


def _decode_attribute(value: str) -> str:
    """Decode only complete entities, preserving URL query parameters such as ``&copy=1``."""
    return _ENTITY.sub(
        lambda m: m[0] if m[1] and m[1] not in html5 else _decode_entities(m[0]), value
    )


def _start_tag_closing_rules(name: str) -> list[tuple[Set[str], Set[str]]]:
    rules = [({"p"}, _SCOPE_TAGS | {"button"})] if name in _BLOCK_TAGS else []
    if name in ("li", "dd", "dt"):
        siblings = {"li"} if name == "li" else {"dd", "dt"}
        rules.append((siblings, _STRUCTURAL_TAGS - {"address", "div", "p"}))
    elif name in ("td", "th", "tr"):
        rules.append(({"tr"} if name == "tr" else {"td", "th"}, {"table"}))
    elif name == "a":
        rules.append(({"a"}, _STRUCTURAL_TAGS))
    return rules


def _end_tag_closing_rules(name: str) -> list[tuple[Set[str], Set[str]]]:
    if name in ("body", "html"):
        return []
    if name in _TABLE_TAGS:
        return [({name}, {"table"})]
    if name == "li":
        return [({name}, _SCOPE_TAGS | {"ol", "ul"})]
    names = _HEADING_TAGS if name in _HEADING_TAGS else {name}
    return [(names, _SCOPE_TAGS if name in _STRUCTURAL_TAGS else _STRUCTURAL_TAGS)]
