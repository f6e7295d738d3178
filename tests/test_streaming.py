"""Test that streams match batch results for any micro-batch size and after a crash at any step."""

import csv
import io
import os
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from shelflake.crawl.queries import crawl_to_raw_csv
from shelflake.lake.ingest import IngestReport
from shelflake.plans.bronze import to_bronze
from shelflake.plans.gold import to_gold
from shelflake.plans.silver import to_silver
from shelflake.schemas import RAW_HEADERS
from shelflake.sources.files import Folder
from shelflake.sources.tables import read_table
from shelflake.streaming import layers, queries
from shelflake.streaming.landing_watch import LandingWatcher, file_outcomes
from tests.support.compare import assert_same_rows, group_rows, collect_sorted_values
from tests.support.pages import (
    make_card_html,
    extract_cards,
    make_page_fetch,
    extract_histogram,
)
from tests.support.stops import stopped_at
from tests.support.tables import (
    INPUT_SCHEMAS,
    make_csv_text,
    make_df,
    make_listing,
    make_raw_df,
    read_input,
    make_silver_df,
    write_table,
)

PRICES = (1000, 950, 855, 855, 700)


def get_arrival_time(day_offset):
    return datetime(2025, 1, 7 + day_offset)


@pytest.fixture
def raw_stream(spark, tmp_path):
    """Stream one product at each of ``PRICES``, one day apart, with two days per micro-batch."""
    for day, price in enumerate(PRICES):
        path = tmp_path / "inbox" / f"{day}.parquet"
        record = make_listing(
            arrived_at=get_arrival_time(day), price_after_discount=str(price)
        )
        write_table(path, "raw_listings", [record])
        os.utime(path, (day + 1, day + 1))
    reader = spark.readStream.schema(make_raw_df(spark, []).schema).option(
        "maxFilesPerTrigger", 2
    )
    return reader.parquet(str(tmp_path / "inbox"))


@pytest.fixture
def silver_stream(raw_stream):
    return to_silver(to_bronze(raw_stream, keep=["arrived_at"]), keep=["arrived_at"])


def test_late_and_same_day_files_reach_gold_after_crash(lake, tmp_path):
    (tmp_path / "first.csv").write_text(make_csv_text([make_listing(title="first")]))
    with stopped_at(layers, "silver_to_gold"):
        layers.run_all_layers(lake, str(tmp_path))

    late_listing = make_listing(title="late", run_timestamp="2024-06-06 10:00:00")
    (tmp_path / "late.csv").write_text(
        make_csv_text([late_listing, make_listing(title="same day")])
    )
    os.utime(tmp_path / "late.csv", (1, 1))
    for _ in range(2):
        layers.run_all_layers(lake, str(tmp_path))
        assert collect_sorted_values(lake.gold.read(), "product_name") == [
            "first",
            "late",
            "same day",
        ]

    with pytest.raises(ValueError, match="takes no batch writes"):
        lake.gold.append(lake.gold.read())


def test_outcomes_are_recorded_exactly_once_and_corrected_file_reaches_gold(
    lake, tmp_path
):
    def run_pipeline():
        return layers.run_all_layers(lake, str(tmp_path), files_per_batch=1)

    files = {
        "_a.csv": make_csv_text([make_listing(title="a")]),
        "b:1.csv": "",
        ".csv": "x",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert run_pipeline() == IngestReport(1, {"empty": 1, "bad_header": 1})
    (tmp_path / "b:1.csv").write_text(make_csv_text([make_listing(title="b")]))
    with stopped_at(Folder, "move"):
        run_pipeline()
    with stopped_at(LandingWatcher, "look", after=True):
        run_pipeline()
    assert run_pipeline() == IngestReport()

    assert collect_sorted_values(lake.gold.read(), "product_name") == ["a", "b"]
    outcomes = [
        (os.path.basename(path), *rest) for path, *rest in file_outcomes(lake).collect()
    ]
    assert sorted(outcomes) == [
        (".csv", 1, "bad_header"),
        ("_a.csv", 1, "loaded"),
        ("b:1.csv", 1, "empty"),
        ("b:1.csv", 2, "loaded"),
    ]


def test_running_stream_ingests_files_on_arrival(lake, tmp_path):
    watcher = LandingWatcher(lake, str(tmp_path))
    query = layers.records_to_bronze(lake, watcher.records()).start()
    with ThreadPoolExecutor() as pool:
        poll_future = pool.submit(watcher.keep_looking, query, seconds=1)
        try:
            (tmp_path / "run.csv").write_text(
                make_csv_text([make_listing(title="landed")])
            )
            while (
                file_outcomes(lake).filter("outcome = 'loaded'").isEmpty()
                and not poll_future.done()
            ):
                query.awaitTermination(1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_values(lake.bronze.read(), "title") == ["landed"]


def test_two_monthly_runs_match_batch_pipeline(spark, data_dir):
    expected_df = to_gold(to_silver(to_bronze(crawl_to_raw_csv(spark, data_dir))))
    assert_same_rows(queries.pages_to_gold_run(spark, data_dir), expected_df)


@pytest.mark.parametrize(("owner", "step"), [(Folder, "move"), (layers, "catch_up")])
def test_monthly_job_loads_each_crawl_exactly_once_after_crash(
    spark, lake, tmp_path, owner, step
):
    crawls = [
        make_page_fetch(
            day, make_card_html(f"day {day}"), run_ended_at=get_arrival_time(day)
        )
        for day in (1, 2)
    ]
    pages_df = make_df(spark, INPUT_SCHEMAS["result_pages"], crawls)
    popovers_df = make_df(spark, INPUT_SCHEMAS["rating_popovers"], [])
    with stopped_at(owner, step, after=True):
        layers.run_crawl(lake, pages_df, popovers_df, str(tmp_path))
    layers.run_crawl(lake, pages_df, popovers_df, str(tmp_path))
    assert collect_sorted_values(lake.gold.read(), "product_name") == ["day 1", "day 2"]


def test_batch_table_rejects_streaming_writes(spark, lake, tmp_path):
    lake.bronze.append(to_bronze(make_raw_df(spark, [make_listing()])))
    with pytest.raises(ValueError, match="takes no stream"):
        layers.run_all_layers(lake, str(tmp_path))
    assert lake.bronze.read().count() == 1


def test_landing_to_gold_run_matches_reference_csv_reader(spark, data_dir):
    records = []
    for file in read_input(data_dir, "landing_files"):
        reader = csv.DictReader(
            io.StringIO(file["file_text"].lstrip("\ufeff\r\n"), newline="")
        )
        has_valid_header = sorted(reader.fieldnames or []) == sorted(
            RAW_HEADERS.values()
        )
        if has_valid_header and re.fullmatch(r"data/[^/]*\.csv", file["file_path"]):
            records += [
                {name: row[h] or None for name, h in RAW_HEADERS.items()}
                for row in reader
            ]
    expected_df = to_gold(make_silver_df(spark, records))
    assert_same_rows(queries.landing_to_gold_run(spark, data_dir), expected_df)


@pytest.fixture(scope="module")
def rated_cards(data_dir):
    popovers = group_rows(read_input(data_dir, "rating_popovers"), "page_id", "card_no")
    expected = []
    for page in read_input(data_dir, "result_pages"):
        for card in extract_cards(page["html"]):
            histograms_in_window = [
                extract_histogram(row["html"])
                for row in popovers[page["page_id"], card["card_no"]]
                if timedelta(0)
                <= row["captured_at"] - page["fetched_at"]
                <= timedelta(minutes=10)
            ]
            expected.append(
                {
                    "page_id": page["page_id"],
                    "card_no": card["card_no"],
                    "category": page["category"],
                    "title": card["title"],
                    "matched": bool(histograms_in_window),
                    "star_rating_percentage": min(histograms_in_window, default=None),
                }
            )
    return expected


def test_stream_join_matches_cards_to_popovers_within_time_window(
    spark, data_dir, rated_cards
):
    assert_same_rows(queries.stream_card_popover_join(spark, data_dir), rated_cards)
