"""Named queries that profile, validate and audit the landing folder and the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.plans import inputs
from shelflake.quality import (
    drift,
    landing_audit,
    lateness,
    profiles,
    sampling,
    validation,
)
from shelflake.sources.scratch import write_scratch_table
from shelflake.sources.tables import read_documents, read_table


def landing_ledger_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List new landing files in load order, and ledger entries whose files are missing."""
    files = read_table(spark, data_dir, "landing_files")
    return landing_audit.diff_against_ledger(
        files, read_table(spark, data_dir, "ingest_ledger")
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landing file names, headers, record structure and duplicate content before loading."""
    return landing_audit.audit_files(read_documents(spark, data_dir, "landing_files"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing file's column types from its values to detect schema drift."""
    return landing_audit.infer_column_types(
        read_documents(spark, data_dir, "landing_files")
    )


def null_profile_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SQL nulls and missing-value placeholders in every bronze, silver and gold column."""
    return profiles.profile_layer_nulls(inputs.bronze(spark, data_dir))


def bronze_rows_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows and crawl runs per scrape date, plus total rows, to verify a load."""
    return profiles.count_rows_by_date(inputs.bronze(spark, data_dir))


def bronze_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for every raw column in bronze."""
    return profiles.text_summary(inputs.bronze(spark, data_dir))


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the mart's latest data."""
    return profiles.preview(inputs.gold(spark, data_dir))


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records that bronze or silver drop to a quarantine table, with the reason."""
    rejected = validation.find_rejected_records(inputs.raw(spark, data_dir))
    return write_scratch_table(rejected, "quarantine")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each crawl file's row counts across raw, bronze, silver and gold."""
    return validation.reconcile_files(inputs.raw(spark, data_dir))


def gold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the mart's range and consistency checks per scrape date."""
    return write_scratch_table(
        validation.validate_mart(inputs.gold(spark, data_dir)), "validation"
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imputed values in silver per scrape date."""
    return validation.count_imputations(inputs.bronze(spark, data_dir))


def star_rating_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose rating contradicts their star histogram, indicating a misparsed card."""
    return validation.find_rating_mismatches(inputs.silver(spark, data_dir))


def unparsed_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the patterns of raw values that silver cannot parse, to detect new text formats."""
    return drift.profile_unparsed_patterns(inputs.bronze(spark, data_dir))


def parser_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that the silver and legacy rules parse differently."""
    return drift.find_parser_mismatches(inputs.bronze(spark, data_dir))


def extraction_breakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crawl files where a field's missing rate spikes, indicating a page layout change."""
    return drift.detect_missing_rate_drift(inputs.raw(spark, data_dir))


def layer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog and next watermark for silver and gold."""
    watermarks = read_table(spark, data_dir, "layer_marks")
    return lateness.compute_backlog(inputs.bronze(spark, data_dir), watermarks)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving data that a strict date watermark would exclude from silver."""
    return lateness.find_late_arrivals(inputs.raw(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of twenty offers per category for manual review."""
    return sampling.sample_per_category(inputs.load_monthly_prices(spark, data_dir))
