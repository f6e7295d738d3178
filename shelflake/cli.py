"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.advice.full_advice import write_advice
from shelflake.crawl import run_files
from shelflake.lake import catalog, incremental, ingest, reconcile, repair
from shelflake.lake.layout import DEFAULT_DATABASE, LAYERS, Lake
from shelflake.plans import legacy
from shelflake.quality import profiles, validation
from shelflake.registry import get_queries_by_name
from shelflake.reports import REPORTS, publish_reports
from shelflake.session import build_session
from shelflake.sources.dated_table import DEFAULT_FORMAT, FORMATS
from shelflake.sources.exports import csv_writer
from shelflake.streaming.landing_watch import build_file_report
from shelflake.streaming.layers import run_all_layers, run_crawl

DEFAULT_DISPLAY_ROWS = 20
MAX_DISPLAY_CHARS = 80

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    return options.command(spark or build_session(options.master), options) or 0


def _land(spark: SparkSession, options: Namespace) -> None:
    """Parse stored result pages and popovers into one CSV file per new crawl run."""
    pages = spark.read.parquet(options.pages)
    popovers = spark.read.parquet(options.popovers)
    print(f"runs landed: {run_files.land_new_runs(pages, popovers, options.landing)}")


def _bronze(spark: SparkSession, options: Namespace) -> None:
    """Ingest landing files that have not yet been loaded into bronze."""
    _print_ingest_report(
        ingest.ingest_new_files(_create_lake(spark, options), options.landing)
    )


def _silver(spark: SparkSession, options: Namespace) -> None:
    """Clean the bronze date partitions newer than the silver watermark."""
    print(f"silver is at {incremental.run_silver(_create_lake(spark, options))}")


def _gold(spark: SparkSession, options: Namespace) -> None:
    """Load silver dates newer than the gold watermark into the mart and refresh the catalog."""
    print(f"gold is at {incremental.run_gold(_create_lake(spark, options))}")


def _run(spark: SparkSession, options: Namespace) -> None:
    """Stream all new landing files through bronze, silver and gold, then exit."""
    lake = _create_lake(spark, options)
    report = run_all_layers(
        lake, options.landing, options.files_per_batch, options.drop_repeats
    )
    _print_ingest_report(report)


def _run_crawl(spark: SparkSession, options: Namespace) -> None:
    """Land each new crawl run from its pages and popovers, and stream it through to gold."""
    pages = spark.read.parquet(options.pages)
    popovers = spark.read.parquet(options.popovers)
    _print_ingest_report(
        run_crawl(_create_lake(spark, options), pages, popovers, options.landing)
    )


def _files(spark: SparkSession, options: Namespace) -> None:
    """List the ingestion status of each landing file, with currently rejected files first."""
    report = build_file_report(_create_lake(spark, options))
    _output_result(
        report.orderBy(report.final_outcome == "loaded", "file_path"), options
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild silver and gold date partitions that are out of sync with bronze."""
    lake = _create_lake(spark, options)
    rebuilt_dates = repair.backfill(lake, options.dates)
    catalog.register_all(lake)
    print(f"dates rebuilt: {', '.join(map(str, rebuilt_dates)) or 'none'}")


def _deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Remove duplicate rows from bronze. Run backfill afterwards."""
    deduplicated = repair.deduplicate_bronze(_create_lake(spark, options))
    print(f"rows removed: {deduplicated.selectExpr('sum(copies - 1)').first()[0] or 0}")


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Show a layer's schema, missing values, text statistics and latest rows."""
    df = getattr(_create_lake(spark, options), options.layer).read()
    df.printSchema()
    for profile in (profiles.null_profile, profiles.text_summary, profiles.preview):
        profile(df).show(DEFAULT_DISPLAY_ROWS)


def _validate(spark: SparkSession, options: Namespace) -> int:
    """Validate the mart; exit with status 1 if a rule's daily failure rate exceeds tolerance."""
    report = validation.validate_mart(_create_lake(spark, options).gold.read())
    failures = report.filter(
        report.failed_rows > report.checked_rows * options.tolerance
    )
    # Safe to collect: the report has one row per rule and calendar day.
    failed_checks = failures.orderBy("scrape_date", "rule_name").collect()
    for row in failed_checks:
        print(
            f"{row.scrape_date} {row.rule_name}: {row.failed_rows} of {row.checked_rows} rows"
        )
    return 1 if failed_checks else 0


def _reconcile(spark: SparkSession, options: Namespace) -> int:
    """Reconcile each stored layer with its source; exit with status 1 if any date differs."""
    raw = spark.read.parquet(options.raw)
    report = reconcile.write_reconciliation(
        _create_lake(spark, options), raw, options.output
    )
    # Safe to collect: the report has one row per layer and calendar day.
    failed_checks = (
        report.filter("NOT passed").orderBy("scrape_date", "layer").collect()
    )
    for row in failed_checks:
        difference = f"{row.missing_rows} missing, {row.surplus_rows} surplus"
        print(f"{row.scrape_date} {row.layer}: {difference}")
    return 1 if failed_checks else 0


def _advise(spark: SparkSession, options: Namespace) -> None:
    """Generate recommendations and price verdicts for shopper requests from the silver table."""
    write_advice(
        _create_lake(spark, options),
        spark.read.parquet(options.requests),
        options.output,
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over products_silver, products_gold and products_gold_latest."""
    lake = _create_lake(spark, options)
    catalog.register_all(lake)
    spark.catalog.setCurrentDatabase(lake.database)
    _output_result(spark.sql(options.statement), options)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Write report tables from the silver and gold layers."""
    publish_reports(_create_lake(spark, options), options.output, options.reports)


def _clean_exports(spark: SparkSession, options: Namespace) -> None:
    """Clean legacy single-category CSV exports and write them to a new CSV directory."""
    cleaned = legacy.clean_exports(legacy.read_exports(spark, options.exports))
    csv_writer(cleaned).save(options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a directory of input tables."""
    _output_result(get_queries_by_name()[options.name](spark, options.data), options)


def _create_lake(spark: SparkSession, options: Namespace) -> Lake:
    locations = {name: getattr(options, name) for name in (*LAYERS, "state")}
    return Lake(
        spark,
        options.lake,
        **locations,
        storage_format=options.format,
        database=options.database,
    )


def _print_ingest_report(report: ingest.IngestReport) -> None:
    print(f"files loaded: {report.loaded}, refused: {report.refused.total()}")


def _output_result(df: DataFrame, options: Namespace) -> None:
    if options.explain:
        df.explain("formatted")
    elif options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=MAX_DISPLAY_CHARS)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "shelflake", description="A lakehouse for scraped shop listings."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    lake = _lake_options()
    landing = _landing_options()
    crawl = _crawl_options()
    result = _result_options()

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("land", _land, crawl, landing)
    add_command("bronze", _bronze, lake, landing)
    add_command("silver", _silver, lake)
    add_command("gold", _gold, lake)
    run_parser = add_command("run", _run, lake, landing)
    run_parser.add_argument(
        "--files-per-batch", type=int, default=ingest.FILES_PER_LOAD
    )
    run_parser.add_argument(
        "--drop-repeats", action="store_true", help="load each record only once"
    )
    add_command("run-crawl", _run_crawl, crawl, lake, landing)
    add_command("files", _files, lake, result)
    add_command("backfill", _backfill, lake).add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="check only these dates"
    )
    add_command("deduplicate", _deduplicate, lake)
    add_command("profile", _profile, lake).add_argument("layer", choices=LAYERS)
    add_command("validate", _validate, lake).add_argument(
        "--tolerance",
        type=float,
        default=0.0,
        help="share of a date's rows that may fail a rule",
    )
    reconcile_parser = add_command("reconcile", _reconcile, lake)
    reconcile_parser.add_argument(
        "--raw", required=True, help="Parquet table of the raw records"
    )
    reconcile_parser.add_argument(
        "--output", required=True, help="new folder for the report"
    )
    advise_parser = add_command("advise", _advise, lake)
    advise_parser.add_argument(
        "--requests", required=True, help="Parquet table of shopper requests"
    )
    advise_parser.add_argument(
        "--output", required=True, help="new folder for the answers"
    )
    add_command("sql", _sql, lake, result).add_argument("statement")
    publish_parser = add_command("publish", _publish, lake)
    publish_parser.add_argument(
        "--output", required=True, help="new folder for this run's reports"
    )
    publish_parser.add_argument(
        "--reports", nargs="+", choices=REPORTS, default=tuple(REPORTS)
    )
    exports_parser = add_command("clean-exports", _clean_exports)
    exports_parser.add_argument("exports", help="CSV file or folder")
    exports_parser.add_argument("output", help="new folder for the cleaned CSV")
    _describe_queries(add_command("query", _query, result))
    return parser


def _describe_queries(parser: ArgumentParser) -> None:
    queries = get_queries_by_name()
    parser.add_argument("name", choices=queries, metavar="NAME")
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in queries.items()
    )


def _lake_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--lake", required=True, help="folder of the layers and the job state"
    )
    for name in (*LAYERS, "state"):
        parser.add_argument(
            f"--{name}", help=f"use this folder instead of <lake>/{name}"
        )
    parser.add_argument("--format", default=DEFAULT_FORMAT, choices=FORMATS)
    parser.add_argument("--database", default=DEFAULT_DATABASE, help="catalog database")
    return parser


def _crawl_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--pages", required=True, help="Parquet table of fetched result pages"
    )
    parser.add_argument(
        "--popovers", required=True, help="Parquet table of rating popovers"
    )
    return parser


def _landing_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--landing", required=True, help="folder of the crawl runs' CSV files"
    )
    return parser


def _result_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=DEFAULT_DISPLAY_ROWS, help="rows to show otherwise"
    )
    parser.add_argument("--explain", action="store_true", help="show the plan instead")
    return parser
