"""Test extraction of raw listing files from stored pages against a DOM-based reference."""

import csv
import time
from itertools import count

import pytest

from shelflake.crawl import extract, queries, run_files
from shelflake.schemas import RAW_HEADERS
from shelflake.sources.html import Selectors
from tests.support.compare import assert_same_rows, group_rows, collect_sorted_values
from tests.support.odd_rows import make_edge_case_pages, make_edge_case_popovers
from tests.support.pages import (
    NULL_HISTOGRAM,
    make_card_html,
    extract_cards,
    make_page_fetch,
    extract_histogram,
)
from tests.support.tables import INPUT_SCHEMAS, make_df, read_input


@pytest.fixture(scope="module")
def pages(data_dir):
    fetches = read_input(data_dir, "result_pages")
    return [{**page, "cards": extract_cards(page["html"])} for page in fetches]


@pytest.fixture(scope="module")
def histograms(data_dir):
    popovers = read_input(data_dir, "rating_popovers")
    return {
        (row["page_id"], row["card_no"]): extract_histogram(row["html"])
        for row in popovers
    }


@pytest.mark.parametrize(
    ("selector", "html", "texts"),
    [
        ("p.a.b", "<P CLASS='b c a'>one<p class=a>two", ["one"]),
        ("a > span", "<a><span>one</span><i><span>two</span></i></a>", ["one"]),
        (
            "#x li",
            "<ul id=x><li>one<li>two<ul><li>2</ul></ul><li>no",
            ["one", "two2", "2"],
        ),
        (
            "b",
            "<!-- <b>no</b> --><script>'<b>no</b>'</script><b>1<!-- c -->2</b>",
            ["12"],
        ),
        ('[k="a>b"]', '<i k="a>b"> 1 &lt; 2&nbsp;&#8377;\n</i>', ["1 < 2 ₹"]),
        ("div", "<div>a < b<img src=x></span><b>c</div>d", ["a < bc"]),
        ("span", "<div><span>never closed</div>outside", ["never closed"]),
        ("a > span", "<p><a>one</p><span>resumed</span>", ["resumed"]),
        (
            "td",
            "<table><tr><td>one<td>two</div><tr><td>three</table>",
            ["one", "two", "three"],
        ),
        pytest.param("b", f"<b>&#{'9' * 5000};</b>", ["\ufffd"], id="overlong entity"),
        (
            "b",
            "<b>1</b><svg><title/></svg><b>2</b><math><style a='' /></math><b>3",
            list("123"),
        ),
        ("b", "<svg></svg><svg/><script/><b>in script</b></script><b>1</b>", ["1"]),
        ("span", '<span>cut off <a href="x', ["cut off"]),
    ],
)
def test_selectors_match_browser_parsing(selector, html, texts):
    assert [
        element.text for element in Selectors({"it": selector}).find(html)["it"]
    ] == texts


def test_extracts_cards_after_self_closing_svg_tags(spark):
    icons = ["<svg><title/></svg>", "<svg><style/></svg>", ""]
    html = "".join(
        make_card_html(title, extra=icon) for title, icon in zip("abc", icons)
    )
    cards_df = extract.page_cards(
        make_df(spark, INPUT_SCHEMAS["result_pages"], [make_page_fetch(1, html)])
    )
    assert collect_sorted_values(cards_df, "title") == ["a", "b", "c"]


def test_parses_deeply_nested_page_in_linear_time():
    html = "<b>" + "<div>" * 50_000 + "</b><span>deep</span>" * 20_000
    start = time.process_time()
    assert len(Selectors({"it": "div span"}).find(html)["it"]) == 20_000
    assert time.process_time() - start < 10


def test_preserves_url_parameters_that_resemble_html_entities():
    (image,) = Selectors({"it": "img"}).find(
        '<img src="/i?a=1&amp;b=2&copy=3" src="second">'
    )["it"]
    assert image.attributes["src"] == "/i?a=1&b=2&copy=3"


def test_card_fields(spark, data_dir, pages):
    expected = [
        {"page_id": page["page_id"], **card} for page in pages for card in page["cards"]
    ]
    assert_same_rows(queries.page_card_fields(spark, data_dir), expected)


def test_popover_histograms(spark, data_dir, histograms):
    expected = [
        {"page_id": page_id, "card_no": card_no, "star_rating_percentage": text}
        for (page_id, card_no), text in histograms.items()
    ]
    assert_same_rows(queries.popover_star_histograms(spark, data_dir), expected)


def test_run_files_contain_all_cards_in_result_order(
    spark, data_dir, pages, histograms
):
    expected = []
    sorted_pages = sorted(pages, key=lambda page: (page["page_no"], page["page_id"]))
    for (ended_at, category), search_pages in group_rows(
        sorted_pages, "run_ended_at", "category"
    ).items():
        cards = [
            (page["page_id"], card) for page in search_pages for card in page["cards"]
        ]
        for position, (page_id, card) in zip(count(1), cards):
            fields = {
                name: value or None for name, value in card.items() if name != "card_no"
            }
            histogram = histograms.get((page_id, card["card_no"]), NULL_HISTOGRAM)
            run_metadata = {
                "file_name": f"{ended_at:%Y%m%d_%H%M%S}.csv",
                "run_timestamp": f"{ended_at:%Y-%m-%d %H:%M:%S}",
                "category": category,
                "product_id": str(position),
            }
            expected.append(
                {**run_metadata, **fields, "star_rating_percentage": histogram}
            )
    assert_same_rows(queries.crawl_to_raw_csv(spark, data_dir), expected)


def reference_gap_reason(search_pages, page_no):
    fetches = [page for page in search_pages if page["page_no"] == page_no]
    if not fetches:
        return "not_fetched"
    if all(page["html"] is None for page in fetches):
        return "lost"
    has_later_cards = any(
        page["cards"] and page_no < page["page_no"] <= 19 for page in search_pages
    )
    return (
        "no_cards"
        if has_later_cards and not any(page["cards"] for page in fetches)
        else None
    )


def test_crawl_gaps(spark, data_dir, pages):
    expected = [
        {
            "run_ended_at": ended_at,
            "category": category,
            "page_no": page_no,
            "reason": reason,
            "fetches": sum(page["page_no"] == page_no for page in search_pages),
            "url": f"https://shop.example/s?k={category}"
            + f"&page={page_no}" * (page_no > 1),
        }
        for (ended_at, category), search_pages in group_rows(
            pages, "run_ended_at", "category"
        ).items()
        for page_no in range(1, 20)
        if (reason := reference_gap_reason(search_pages, page_no))
    ]
    assert_same_rows(queries.crawl_gaps(spark, data_dir), expected)


def test_landing_writes_one_csv_per_run_and_is_idempotent(spark, tmp_path):
    pages_df = make_df(spark, INPUT_SCHEMAS["result_pages"], make_edge_case_pages())
    popovers_df = make_df(
        spark, INPUT_SCHEMAS["rating_popovers"], make_edge_case_popovers()
    )
    assert run_files.land_new_runs(pages_df, popovers_df, tmp_path) == 1
    with (tmp_path / "20251206_130000.csv").open(
        encoding="utf-8", newline=""
    ) as csv_file:
        rows = list(csv.DictReader(csv_file))
    assert list(rows[0]) == list(RAW_HEADERS.values())
    assert [row["Product_ID"] for row in rows] == list("12345678")
    assert (rows[0]["Title"], rows[0]["Category"]) == (
        'Tea & "Café", 🔥 \\',
        'Tea, "Café"',
    )
    assert run_files.land_new_runs(pages_df, popovers_df, tmp_path) == 0
    assert len(list(tmp_path.glob("*.csv"))) == 1
