"""Test that stored HTML is passed to Python workers in small batches. All pages are synthetic."""

import tracemalloc

import pytest

from shelflake.crawl import queries as crawl
from shelflake.sources.html import Selectors
from shelflake.streaming import queries as streaming
from tests.support.compare import collect_rows, settings, collect_sorted_values
from tests.support.pages import (
    make_popover_capture,
    make_card_html,
    make_page_fetch,
    make_popover_html,
)
from tests.support.tables import write_table
from tests.support.usage import batches_of_at_most

PAGE_COUNT = 60


@pytest.fixture
def bulky_crawl(spark, tmp_path):
    """Yield a data directory with 6 MB of pages and 6 MB of popovers, each read by one task."""
    padding = f"<!--{'x' * 100_000}-->"
    tables = {
        "result_pages": [
            make_page_fetch(page_id, make_card_html(extra=padding))
            for page_id in range(PAGE_COUNT)
        ],
        "rating_popovers": [
            make_popover_capture(page_id, 1, make_popover_html(["20%"] * 5) + padding)
            for page_id in range(PAGE_COUNT)
        ],
    }
    for name, rows in tables.items():
        for part in range(spark.sparkContext.defaultParallelism):
            write_table(
                tmp_path / f"{name}.parquet/{part}.parquet", name, [] if part else rows
            )
    original_batch_size = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with batches_of_at_most(2 << 20), settings(
        spark, {"spark.sql.shuffle.partitions": 1}
    ):
        yield str(tmp_path)
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_batch_size
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (crawl.crawl_to_raw_csv, PAGE_COUNT),
        (crawl.page_card_fields, PAGE_COUNT),
        (crawl.popover_star_histograms, PAGE_COUNT),
        (crawl.crawl_gaps, 18),
    ],
)
def test_stored_pages_are_read_in_small_batches(spark, bulky_crawl, query, n_rows):
    assert len(collect_rows(query(spark, bulky_crawl))) == n_rows


def test_monthly_job_reads_pages_in_small_batches(spark, bulky_crawl):
    gold_df = streaming.pages_to_gold_run(spark, bulky_crawl)
    assert collect_sorted_values(gold_df, "current_price") == [1499] * PAGE_COUNT


def test_selectors_do_not_retain_large_tags_across_pages():
    selectors = Selectors({"photo": "div.card img"})
    tracemalloc.start()
    try:
        for i in range(300):
            data_uri = f"data:image/png;base64,{i}{'A' * 100_000}"
            matches = selectors.find(f'<div class="card"><img src="{data_uri}"></div>')
            assert [photo.attributes["src"] for photo in matches["photo"]] == [data_uri]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 << 20
