"""Named queries over the crawl's category list, pages and popovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.crawl import extract, frontier, run_files
from shelflake.sources.scratch import create_scratch_folder
from shelflake.sources.tables import read_documents, read_table


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every search result URL to fetch for the category list."""
    return frontier.build_frontier(read_table(spark, data_dir, "crawl_categories"))


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's missing or empty result pages that need to be refetched."""
    return frontier.find_crawl_gaps(read_documents(spark, data_dir, "result_pages"))


def page_card_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw fields of every product card on the stored result pages."""
    pages = read_documents(spark, data_dir, "result_pages")
    return extract.page_cards(pages.select("page_id", "html"))


def popover_star_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's star histogram from its captured rating popover."""
    return extract.card_histograms(read_documents(spark, data_dir, "rating_popovers"))


def crawl_to_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's raw listing CSV from its pages and popovers, and read the files back."""
    pages = read_documents(spark, data_dir, "result_pages")
    popovers = read_documents(spark, data_dir, "rating_popovers")
    path = f"{create_scratch_folder(spark, 'crawl')}/runs"
    run_files.write_runs(run_files.build_run_records(pages, popovers), path)
    return run_files.read_runs(spark, path)
