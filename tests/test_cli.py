"""End-to-end CLI tests, from stored pages to published reports."""

import re

import pytest

from shelflake import cli
from shelflake.lake import full_load
from shelflake.plans import inputs
from shelflake.reports import REPORTS, publish_reports
from shelflake.sqlspec import has_sql
from tests.support.compare import assert_same_rows
from tests.support.pages import make_card_html, make_page_fetch
from tests.support.tables import make_csv_text, make_listing, make_request, write_inputs


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Yield a function that runs a CLI command and returns stdout. ``@`` expands to tmp_path."""

    def run_command(command, *extra_args, status=0):
        command = command.replace("LAKE", f"--lake @/lake --database {tmp_path.name}")
        arguments = [arg.replace("@", str(tmp_path)) for arg in command.split()]
        assert cli.main([*arguments, *extra_args], spark) == status
        return capsys.readouterr().out

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_batch_jobs_process_crawl_end_to_end(run, tmp_path):
    cards = make_card_html("Zenko Kettle") + make_card_html("Orvia Kettle", price="0")
    write_inputs(tmp_path, result_pages=[make_page_fetch(1, cards)])
    run(
        "land --pages @/result_pages.parquet --popovers @/rating_popovers.parquet --landing @/in"
    )
    assert run("bronze LAKE --landing @/in") == "files loaded: 1, refused: 0\n"
    assert run("silver LAKE") == "silver is at 2025-01-06\n"
    assert run("gold LAKE") == "gold is at 2025-01-06\n"
    assert "Zenko Kettle" in run(
        "sql LAKE", "SELECT Product_Name FROM products_gold_latest"
    )
    assert "string_null_count" in run("profile LAKE bronze")
    assert run("validate LAKE", status=1).splitlines() == [
        "2025-01-06 price_positive: 1 of 2 rows",
        "2025-01-06 required_values: 1 of 2 rows",
    ]
    assert run("validate LAKE --tolerance 0.5") == ""

    (tmp_path / "in" / "late.csv").write_text(make_csv_text([make_listing()] * 3))
    run("bronze LAKE --landing @/in")
    assert run("deduplicate LAKE") == "rows removed: 2\n"
    assert run("backfill LAKE --dates 2025-01-06") == "dates rebuilt: 2025-01-06\n"


def test_streaming_run_supports_orc_format(run, spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "run.csv").write_text(make_csv_text([make_listing()]))
    (tmp_path / "in" / "other.csv").write_text("Title,Colour\n")
    output = run("run LAKE --landing @/in --format orc --gold @/mart")
    assert output == "files loaded: 1, refused: 1\n"
    assert re.search(
        r"in/other.csv\| *bad_header", run("files LAKE --format orc --rows 1")
    )
    assert list((tmp_path / "mart").glob("scrape_date=2025-01-06/*.orc"))
    run(
        "publish LAKE --format orc --gold @/mart --output @/reports --reports top_discounts"
    )
    assert spark.read.parquet(f"{tmp_path}/reports/top_discounts").count() == 1


def test_monthly_job_loads_pages_into_latest_view(run, tmp_path):
    write_inputs(
        tmp_path, result_pages=[make_page_fetch(1, make_card_html("Zenko Kettle"))]
    )
    input_args = "--pages @/result_pages.parquet --popovers @/rating_popovers.parquet"
    for file_count in (1, 0):
        assert run(f"run-crawl LAKE {input_args} --landing @/in").startswith(
            f"files loaded: {file_count},"
        )
    assert "Zenko Kettle" in run(
        "sql LAKE", "SELECT product_name FROM products_gold_latest"
    )


def test_stored_lake_deduplicates_serves_advice_and_detects_missing_file(
    run, spark, tmp_path
):
    records = [make_listing(title="Zenko Kettle")] * 2
    write_inputs(
        tmp_path,
        raw_listings=records,
        shopper_requests=[make_request(1, keywords="zenko")],
    )
    (tmp_path / "in").mkdir()
    for name in ("run.csv", "run copy.csv"):
        (tmp_path / "in" / name).write_text(make_csv_text(records))
        run("run LAKE --landing @/in --drop-repeats")
    reconcile_command = "reconcile LAKE --raw @/raw_listings.parquet --output"
    assert run(f"{reconcile_command} @/sound") == ""

    run("advise LAKE --requests @/shopper_requests.parquet --output @/answers")
    (advice,) = spark.read.parquet(f"{tmp_path}/answers").collect()
    assert (advice.place, advice.title, advice.verdict) == (1, "Zenko Kettle", "new")

    (data_file,) = tmp_path.glob("lake/gold/scrape_date=*/*.parquet")
    data_file.unlink()
    assert (
        run(f"{reconcile_command} @/damaged", status=1)
        == "2025-01-06 gold: 1 missing, 0 surplus\n"
    )


def test_clean_exports_writes_cleaned_csv(run, tmp_path):
    (tmp_path / "old.csv").write_text(
        'Title,MRP\n"Pad, wired","₹2,499"\n', encoding="utf-8"
    )
    run("clean-exports @/old.csv @/cleaned")
    (output_file,) = (tmp_path / "cleaned").glob("*.csv")
    assert 'old.csv,,"Pad, wired",0,,,,2499.0,' in output_file.read_text(
        encoding="utf-8"
    )


def test_named_query_can_be_shown_explained_or_written(run, spark, tmp_path):
    write_inputs(tmp_path, crawl_categories=[{"category": "Kettle"}])
    assert "Kettle" in run("query crawl_frontier --data @")
    assert "Physical Plan" in run("query crawl_frontier --data @ --explain")
    run("query crawl_frontier --data @ --output @/urls")
    assert spark.read.parquet(f"{tmp_path}/urls").count() == 19


def test_published_reports_match_reference_sql(spark, lake, data_dir, stated, tmp_path):
    full_load.append_history(lake, inputs.raw(spark, data_dir))
    full_load.build_silver(lake)
    full_load.build_gold(lake)
    publish_reports(lake, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == set(REPORTS)
    for name in filter(has_sql, REPORTS):
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), stated(name))
