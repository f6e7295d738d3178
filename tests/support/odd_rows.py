"""Edge-case rows for every input table. All text, whether valid or malformed, is synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from shelflake.schemas import RAW_COLUMNS
from shelflake.sources.replay import RESTART_AT
from tests.support.pages import (
    STAR_LABELS,
    make_popover_capture,
    make_card_html,
    make_page_fetch,
    make_popover_html,
)
from tests.support.tables import make_csv_text, make_listing, make_request

EDGE_CASE_TEXTS = {
    "title": [
        " ",
        "NULL",
        "®™ –",
        'Zenko 82 cm (32") TV, Black \\',
        "two  spaces  in a row and more",
        "line\nbreak 0 W",
        "Größe Éclair घर के लिए 🔥 2.5kg",
        "Zenko " + "very long " * 600 + "750W",
    ],
    "number_of_reviews": [
        "0",
        " 12 ",
        "12.9",
        ".9",
        "-5",
        "(12)",
        "1e3",
        "99999999999",
        "१२",
    ],
    "rating": [
        "4.25",
        "4.35 stars",
        "Approx. 4",
        "3,7 out of 5",
        "Save 20 percent",
        "none",
    ],
    "bought_last_month": [
        "2.01K+",
        "1k+",
        "3 left, 2K+ sold",
        " 50+",
        "9999999K",
        "Just launched",
    ],
    "price_after_discount": [
        "0",
        "999.",
        ".5",
        "1,24,999",
        "See options",
        "1.2.3",
        "â‚¹799",
    ],
    "mrp": ["₹0", "₹6.84", "M.R.P.: ₹3,149", "Rs. 3,149", "₹ 1,999.50", "₹1,67,77,217"],
    "image_url": ["https://img.example.com/placeholder.png"],
    "star_rating_percentage": [
        "{}",
        "junk",
        "{5: '53%', 4: '2",
        "{'1': '9%', '5': \"91%\"}",
        "{5: '150%', 4: '0%', 3: '0%', 2: '0%', 1: '0%'}",
        "{5: 'most', 4: '', 3: 'null', 2: None, 1: '2.5%'}",
        "{5: 'null', 4: 'null', 3: 'null', 2: 'null', 1: 'null'}",
    ],
    "category": ["kettle", " Kettle ", "Café & Thé / Maté"],
    "product_id": ["007", "-1", "1234567890"],
    "run_timestamp": [
        "2025-02-30 10:00:00",
        "2025-01-06 24:00:00",
        "2025-01-06T10:00:00",
        "2025-1-6 10:00:00",
        "2025-01-06 10:00:00\n",
        "2024-02-29 23:59:59",
    ],
}

_FIRST_ID = 9_000_000
_SHARES = ("61%", "20%", "9%", "4%", "6%")


def make_edge_case_tables(latest_run: str) -> dict[str, list[dict]]:
    """Build rows to append to each table. Some listings use ``latest_run`` to count as current."""
    records = make_edge_case_listings("2025-01-06 10:00:00") + make_edge_case_listings(
        latest_run
    )
    return {
        "raw_listings": records + records[:9] + _make_late_and_tied_listings(),
        "legacy_listings": [{**record, "export_file": "odd.csv"} for record in records],
        "landing_files": make_edge_case_files(),
        "ingest_ledger": [
            {"file_path": "data/vanished.csv"},
            {"file_path": "data/odd copy.csv"},
        ],
        "crawl_categories": [
            {"category": name} for name in ("", "a&b=c", "a&b=c", " Kettle")
        ],
        "result_pages": [
            *make_edge_case_pages(),
            make_page_fetch(-1, make_card_html(), fetched_at=datetime(1960, 1, 1)),
        ],
        "rating_popovers": make_edge_case_popovers(),
        "shopper_requests": make_edge_case_requests(),
    }


def make_edge_case_listings(run_timestamp: str) -> list[dict]:
    """Build listings with and without reviews for each edge-case or missing value."""
    cases = [
        {"number_of_reviews": reviews, column: text}
        for column, texts in EDGE_CASE_TEXTS.items()
        for text in (None, "", "null", *texts)
        for reviews in ("40", "null")
    ]
    arrived_at = datetime.fromisoformat(run_timestamp) + timedelta(
        minutes=5, microseconds=7
    )
    metadata = {"source_file": "archive/odd.csv", "arrived_at": arrived_at}
    valid_listing = make_listing(**metadata, run_timestamp=run_timestamp)
    return [
        {
            **valid_listing,
            "title": f"Oddo OD{product_no} Steel Kettle",
            "product_id": str(product_no),
            **case,
        }
        for product_no, case in enumerate(cases, start=1)
    ] + [
        {**metadata, **dict.fromkeys(RAW_COLUMNS)},
        {**valid_listing, "price_after_discount": "", "mrp": None},
    ]


def make_edge_case_files() -> list[dict]:
    """Build landing files with varied headers, line endings, file names and malformed content."""
    records = make_edge_case_listings("2025-01-06 10:00:00")
    full_csv = make_csv_text(records)
    one_row_csv = make_csv_text([make_listing()])
    text_by_path = {
        "data/odd.csv": full_csv,
        "data/odd copy.csv": full_csv,
        "data/reordered.csv": "\ufeff"
        + make_csv_text(records[:30], RAW_COLUMNS[::-1], "\r\n"),
        "data/blank_lines.csv": "\n" + one_row_csv.replace("\n", "\n\r\n\n"),
        "data/ragged.csv": one_row_csv
        + "only,two\n"
        + one_row_csv.splitlines()[1]
        + ",surplus\n",
        "data/cut_off.csv": one_row_csv
        + '"never closed, 1\n'
        + "x," * 10
        + "2025-01-06 10:00:00",
        "data/header_only.csv": make_csv_text([]),
        "data/empty.csv": "",
        "data/lacks_column.csv": make_csv_text([make_listing()], RAW_COLUMNS[1:]),
        "data/types.csv": "a,b,c,c\n1, 9. ,9223372036854775808,\n-2,1e3,1,null\n",
        "data/_50% off+[é]:1.csv": one_row_csv,
        "data/upper.CSV": one_row_csv,
        "data/old/nested.csv": one_row_csv,
        "elsewhere/outside.csv": one_row_csv,
    }
    return [
        {
            "file_path": path,
            "modified_at": RESTART_AT + timedelta(i % 3 - 1),
            "file_text": text,
        }
        for i, (path, text) in enumerate(text_by_path.items())
    ]


def make_edge_case_pages() -> list[dict]:
    """Build a run of duplicate, missing, empty and out-of-range pages fetched near the restart."""
    ignored_html = f"<!-- {make_card_html('comment')} --><script>x = '{make_card_html('script')}'</script>"
    missing_attrs_html = (
        "<A CLASS='a-declarative a-popover-trigger'></A>"
        '<div class="s-image-fixed-height a-section aok-relative"><IMG alt=x></div>'
    )
    cards = make_card_html(
        'Tea &amp;&nbsp; <b>"Café"</b>,\n 🔥 \\', "", missing_attrs_html
    ) + make_card_html("null")
    run_fields = {
        "run_ended_at": datetime(2025, 12, 6, 13, 0, 0, 250),
        "category": 'Tea, "Café"',
    }
    pages = [
        (1, ignored_html + cards),
        (1, cards),
        (2, None),
        (3, ""),
        (5, cards),
        (6, ""),
        (20, cards),
    ]
    fetched_at = RESTART_AT - timedelta(minutes=2)
    return [
        make_page_fetch(
            _FIRST_ID + i, html, **run_fields, page_no=page_no, fetched_at=fetched_at
        )
        for i, (page_no, html) in enumerate(pages)
    ]


def make_edge_case_popovers() -> list[dict]:
    """Build duplicate, invalid, early and window-boundary popovers for ``make_edge_case_pages``."""
    hidden = make_popover_html(("1%",) * 5, style="z-index: 9; display: none;")
    mislabelled = make_popover_html(_SHARES, ("5 star", "5 stars", "All", "", "1"))
    max_delay = timedelta(minutes=10)
    captures = [
        *[(0, 1, max_delay, hidden + make_popover_html(_SHARES))] * 3,
        (0, 2, max_delay + timedelta(microseconds=1), make_popover_html(_SHARES)),
        (1, 1, timedelta(0), mislabelled),
        (1, 2, -timedelta(seconds=1), make_popover_html(_SHARES)),
        (4, 1, max_delay / 2, None),
        (
            4,
            2,
            max_delay / 2,
            make_popover_html((*_SHARES, "100%"), (*STAR_LABELS, "All")),
        ),
        (4, 9, max_delay / 2, make_popover_html(_SHARES[:4])),
        (99, 1, max_delay / 2, make_popover_html(_SHARES)),
    ]
    fetched_at = make_edge_case_pages()[0]["fetched_at"]
    return [
        make_popover_capture(
            _FIRST_ID + page_index, card_no, html, captured_at=fetched_at + delay
        )
        for page_index, card_no, delay, html in captures
    ]


def make_edge_case_requests() -> list[dict]:
    """Build requests with filters that are missing, unsatisfiable or equal to an offer's value."""
    filter_sets = [
        {
            "budget": math.nan,
            "min_rating": math.nan,
            "keywords": "STEEL, steel; kettle!",
        },
        {"budget": 1499.0, "min_rating": 4.1, "keywords": "größe घर"},
        {"budget": 1498.99999, "min_rating": 4.15, "keywords": "?!"},
        {"budget": math.inf, "min_rating": -1.0, "keywords": ""},
        {"budget": 0.0, "keywords": "kettle unheardof"},
        {"budget": -1.0, "min_rating": 7.0},
        {"category": None, "keywords": "kettle"},
        {"category": "", "keywords": "kettle"},
        {"category": "Café & Thé / Maté", "keywords": "oddo"},
        {"category": "Unknown", "keywords": "kettle"},
    ]
    timestamps = (
        datetime(2020, 1, 1),
        datetime(2025, 1, 6, 10, 5, 0, 7),
        datetime(2025, 2, 1),
    )
    cases = [
        {**filters, "requested_at": ts} for filters in filter_sets for ts in timestamps
    ]
    return [make_request(_FIRST_ID + i, **case) for i, case in enumerate(cases)]


def _make_late_and_tied_listings() -> list[dict]:
    """Build one product's listings, with February arriving after March and tied March records."""
    march = {
        "run_timestamp": "2025-03-06 10:00:00",
        "arrived_at": datetime(2025, 3, 6, 11),
    }
    february = {"run_timestamp": "2025-02-06 10:00:00", "arrived_at": RESTART_AT}
    return [
        make_listing(),
        make_listing(**march),
        make_listing(**march, number_of_reviews="many"),
        make_listing(**march, rating="none"),
        make_listing(**february, price_after_discount="999"),
    ]
