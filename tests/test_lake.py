"""Tests for lake batch jobs: idempotency, failure recovery, late data and the catalog."""

import os
import random
from datetime import date

import pytest
from pyspark.sql.functions import lit, unhex

from shelflake.lake import catalog, full_load, incremental, ingest, reconcile, repair
from shelflake.lake.layout import Lake
from shelflake.plans.gold import to_gold
from shelflake.sources.dated_table import DatePartitionedTable
from shelflake.sources.files import Folder
from tests.support.compare import collect_sorted_values
from tests.support.stops import stopped_at
from tests.support.tables import (
    make_csv_text,
    make_listing,
    make_raw_df,
    make_silver_df,
)
from tests.support.usage import measure_shuffle_bytes

JANUARY, FEBRUARY, MARCH = (date(2025, month, 6) for month in (1, 2, 3))

# Fail before the commit, between commit and move, and halfway through the move.
FAILURE_POINTS = [("create_marker", 1), ("move", 1), ("move", 2)]


def make_dated_listing(scrape_date, title="Kettle"):
    return make_listing(title=title, run_timestamp=f"{scrape_date} 10:00:00")


def load(lake, *records):
    full_load.append_history(lake, make_raw_df(lake.spark, records))


def list_partition_files(table, scrape_date=""):
    return {
        path
        for path in table.read().inputFiles()
        if f"scrape_date={scrape_date}" in path
    }


def test_ingest_loads_each_file_once(lake, tmp_path):
    (tmp_path / "a.csv").write_text(make_csv_text([make_dated_listing(JANUARY, "a")]))
    (tmp_path / "a.csv.tmp").write_text(
        make_csv_text([make_dated_listing(JANUARY, "unfinished")])
    )
    assert ingest.ingest_new_files(lake, str(tmp_path)).loaded == 1

    for name in "bc":
        (tmp_path / f"{name} 'x'.csv").write_text(
            make_csv_text([make_dated_listing(JANUARY, name)])
        )
    assert ingest.ingest_new_files(lake, str(tmp_path), files_per_load=1).loaded == 2

    state_before = list_partition_files(lake.bronze), ingest.get_ledger(lake).commits()
    assert ingest.ingest_new_files(lake, str(tmp_path)) == ingest.IngestReport()
    assert (
        list_partition_files(lake.bronze),
        ingest.get_ledger(lake).commits(),
    ) == state_before
    assert collect_sorted_values(lake.bronze.read(), "title") == ["a", "b", "c"]


def test_rejected_file_is_reported_and_retried_when_modified(lake, tmp_path):
    (tmp_path / "good.csv").write_text(
        make_csv_text([make_dated_listing(JANUARY, "good")])
    )
    (tmp_path / "bad.csv").write_text("Title,Colour\nbad,red\n")
    os.utime(tmp_path / "bad.csv", (1, 1))
    assert ingest.ingest_new_files(lake, str(tmp_path)) == ingest.IngestReport(
        1, {"bad_header": 1}
    )
    assert ingest.ingest_new_files(lake, str(tmp_path)) == ingest.IngestReport()

    (tmp_path / "bad.csv").write_text(
        make_csv_text([make_dated_listing(JANUARY, "mended")])
    )
    assert ingest.ingest_new_files(lake, str(tmp_path)) == ingest.IngestReport(1)
    assert collect_sorted_values(lake.bronze.read(), "title") == ["good", "mended"]


def test_ingest_handles_special_file_names_and_reports_empty_files(lake, tmp_path):
    names = [".h.csv", "2025-01-06 10:00.csv", "50% [a]+{b}#?.csv", "_u.csv"]
    for name in names:
        (tmp_path / name).write_text(make_csv_text([make_dated_listing(JANUARY)]))
    (tmp_path / "empty.csv").touch()
    (tmp_path / "folder.csv").mkdir()
    assert ingest.ingest_new_files(lake, str(tmp_path)) == ingest.IngestReport(
        4, {"empty": 1}
    )
    assert collect_sorted_values(lake.bronze.read(), "file_path") == [
        f"{tmp_path.name}/{n}" for n in names
    ]


@pytest.mark.parametrize(("step", "call"), FAILURE_POINTS)
def test_ingest_loads_exactly_once_after_failure(lake, tmp_path, step, call):
    (tmp_path / "a.csv").write_text(
        make_csv_text([make_dated_listing(JANUARY), make_dated_listing(FEBRUARY)])
    )
    with stopped_at(Folder, step, call):
        ingest.ingest_new_files(lake, str(tmp_path))
    ingest.ingest_new_files(lake, str(tmp_path))
    assert collect_sorted_values(lake.bronze.read(), "scrape_date") == [
        JANUARY,
        FEBRUARY,
    ]


@pytest.mark.parametrize(("step", "call"), FAILURE_POINTS)
def test_silver_loads_exactly_once_after_failure(lake, step, call):
    load(lake, make_dated_listing(JANUARY), make_dated_listing(FEBRUARY))
    with stopped_at(Folder, step, call):
        incremental.run_silver(lake)
    assert incremental.run_silver(lake) == FEBRUARY
    assert collect_sorted_values(lake.silver.read(), "scrape_date") == [
        JANUARY,
        FEBRUARY,
    ]


def test_watermarks_advance_only_for_appended_rows(lake):
    assert (
        incremental.run_silver(lake)
        == incremental.run_gold(lake)
        == incremental.INITIAL_WATERMARK
    )
    load(lake, make_dated_listing(JANUARY), make_dated_listing(FEBRUARY, title="null"))
    assert incremental.run_silver(lake) == incremental.run_gold(lake) == JANUARY

    files_before = list_partition_files(lake.silver), list_partition_files(lake.gold)
    assert incremental.run_silver(lake) == incremental.run_gold(lake) == JANUARY
    assert (
        list_partition_files(lake.silver),
        list_partition_files(lake.gold),
    ) == files_before


def test_incremental_run_after_full_load_adds_no_duplicates(lake):
    load(lake, make_dated_listing(JANUARY))
    full_load.build_silver(lake)
    load(lake, make_dated_listing(FEBRUARY))
    incremental.run_silver(lake)
    assert collect_sorted_values(lake.silver.read(), "scrape_date") == [
        JANUARY,
        FEBRUARY,
    ]
    with pytest.raises(ValueError, match="holds data already"):
        full_load.build_silver(lake)


@pytest.mark.parametrize("stop", [None, *FAILURE_POINTS])
def test_incremental_run_overwrites_partitions_backfilled_past_watermark(lake, stop):
    load(lake, make_dated_listing(JANUARY, "a"))
    repair.backfill(lake)
    load(lake, make_dated_listing(JANUARY, "b"))
    if stop:
        with stopped_at(Folder, *stop):
            incremental.run_silver(lake)
    assert incremental.run_silver(lake) == incremental.run_gold(lake) == JANUARY
    for layer in (lake.silver, lake.gold):
        assert collect_sorted_values(layer.read(), "product_name") == ["a", "b"]


def test_latest_view_reflects_appends_without_being_recreated(spark, lake):
    def make_gold_df(scrape_date, title):
        return to_gold(make_silver_df(spark, [make_dated_listing(scrape_date, title)]))

    lake.gold.append(make_gold_df(JANUARY, "a"))
    catalog.register_gold(lake)
    steps = [
        (FEBRUARY, "b", ["b"]),
        (FEBRUARY, "c", ["b", "c"]),
        (JANUARY, "late", ["b", "c"]),
    ]
    for scrape_date, title, expected in steps:
        lake.gold.append(make_gold_df(scrape_date, title))
        assert (
            collect_sorted_values(catalog.read_latest_view(lake), "product_name")
            == expected
        )
    lake.gold.replace_dates(make_gold_df(MARCH, "d"))
    assert collect_sorted_values(catalog.read_latest_view(lake), "product_name") == [
        "d"
    ]


def test_latest_view_reflects_incremental_gold_loads(lake):
    for scrape_date in (JANUARY, FEBRUARY):
        load(lake, make_dated_listing(scrape_date))
        incremental.run_silver(lake)
        incremental.run_gold(lake)
        assert collect_sorted_values(catalog.read_latest_view(lake), "scrape_date") == [
            scrape_date
        ]


def test_rejects_table_name_registered_by_another_lake(spark, lake, tmp_path):
    catalog.register_silver(lake)
    with pytest.raises(ValueError, match="already registered"):
        catalog.register_silver(Lake(spark, str(tmp_path), database=lake.database))


def test_backfill_rebuilds_only_stale_partitions_and_resumes_after_failure(lake):
    load(lake, make_dated_listing(JANUARY, "a"), make_dated_listing(MARCH, "d"))
    full_load.build_silver(lake)
    full_load.build_gold(lake)
    files_before = list_partition_files(lake.gold, MARCH)

    load(lake, make_dated_listing(JANUARY, "b"), make_dated_listing(FEBRUARY, "c"))
    with stopped_at(DatePartitionedTable, "replace_dates", call=2):
        repair.backfill(lake)
    assert repair.backfill(lake) == [JANUARY, FEBRUARY]
    assert repair.backfill(lake) == []
    assert collect_sorted_values(lake.gold.read(), "product_name") == [
        "a",
        "b",
        "c",
        "d",
    ]
    assert list_partition_files(lake.gold, MARCH) == files_before


def test_backfill_repairs_changed_rows_when_row_counts_match(lake):
    load(lake, make_dated_listing(JANUARY, "a"), make_dated_listing(JANUARY, "a"))
    full_load.build_silver(lake)
    full_load.build_gold(lake)
    load(lake, make_dated_listing(JANUARY, "b"))
    repair.deduplicate_bronze(lake)

    raw_df = make_raw_df(
        lake.spark, [make_dated_listing(JANUARY, title) for title in "aab"]
    )
    (mismatch,) = reconcile.reconcile(lake, raw_df).filter("NOT passed").collect()
    assert mismatch == ("silver", JANUARY, 2, 2, 1, 1, False)
    assert repair.backfill(lake, [JANUARY]) == [JANUARY]
    assert collect_sorted_values(lake.gold.read(), "product_name") == ["a", "b"]
    assert (
        collect_sorted_values(reconcile.reconcile(lake, raw_df), "passed") == [True] * 3
    )


@pytest.mark.parametrize("move", [1, 2])
def test_deduplication_recovers_from_failure_without_data_loss(lake, move):
    load(
        lake,
        make_dated_listing(JANUARY, "a"),
        make_dated_listing(JANUARY, "a"),
        make_dated_listing(JANUARY, "b"),
    )
    with stopped_at(Folder, "move", move):
        repair.deduplicate_bronze(lake)
    repair.deduplicate_bronze(lake)
    assert collect_sorted_values(lake.bronze.read(), "title") == ["a", "b"]


def test_deduplication_rewrites_only_partitions_with_duplicates(lake):
    load(
        lake,
        *[make_dated_listing(JANUARY, None)] * 3,
        make_dated_listing(JANUARY, ""),
        make_dated_listing(FEBRUARY),
    )
    files_before = list_partition_files(lake.bronze, FEBRUARY)
    assert collect_sorted_values(repair.deduplicate_bronze(lake), "copies") == [1, 1, 3]
    assert collect_sorted_values(repair.deduplicate_bronze(lake), "copies") == [1, 1, 1]
    assert list_partition_files(lake.bronze, FEBRUARY) == files_before


def test_reconciliation_shuffle_stays_small_for_wide_rows(lake):
    rng = random.Random(5)
    records = [
        make_dated_listing(JANUARY, rng.randbytes(1000).hex()) for _ in range(500)
    ]
    load(lake, *records)
    full_load.build_silver(lake)
    full_load.build_gold(lake)
    report_df = reconcile.reconcile(lake, make_raw_df(lake.spark, records))

    def assert_reconciled():
        assert collect_sorted_values(report_df, "passed") == [True] * 3

    assert measure_shuffle_bytes(lake.spark, assert_reconciled) < 1000 * len(records)


def test_reconciliation_distinguishes_rows_with_same_string_representation(lake):
    def make_records_df(*pairs, invalid_byte):
        # The invalid UTF-8 is synthetic test data.
        invalid_title = unhex(lit(invalid_byte)).cast("string")
        rows = [
            make_listing(title=title, number_of_reviews=reviews)
            for title, reviews in pairs
        ]
        invalid_df = make_raw_df(lake.spark, [make_listing()]).withColumn(
            "title", invalid_title
        )
        return make_raw_df(lake.spark, rows).union(invalid_df)

    full_load.append_history(
        lake, make_records_df(("a,b", "c"), (None, ""), (None, None), invalid_byte="FE")
    )
    raw_df = make_records_df(("a", "b,c"), ("", None), (None, None), invalid_byte="FF")
    (mismatch,) = reconcile.reconcile(lake, raw_df).filter("layer = 'bronze'").collect()
    assert mismatch == ("bronze", JANUARY, 4, 4, 3, 3, False)


def test_reconciliation_treats_signed_zeros_as_equal(lake):
    silver_df = make_silver_df(lake.spark, [make_listing()])
    lake.silver.append(silver_df.withColumn("rating", lit(0.0)))
    lake.gold.append(to_gold(silver_df.withColumn("rating", lit(-0.0))))
    report_df = reconcile.reconcile(lake, make_raw_df(lake.spark, []))
    assert collect_sorted_values(report_df.filter("layer = 'gold'"), "passed") == [True]
