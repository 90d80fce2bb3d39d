"""Queries that detect data quality issues in the feeds and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.jobs.quarantine import write_accepted_and_rejected
from tillroll.operators import audits, delays, estimates, orders, quality
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.csv_records import audit_csv_files
from tillroll.operators.marts import BY_COUNTRY, KPIS, MARTS
from tillroll.plans.inputs import (
    STORED_TABLES,
    STORED_TRANSACTIONS,
    csv_files,
    invoice_lines,
    stored,
    topic_messages,
)
from tillroll.schemas import LINE_KEY
from tillroll.session import ensure_parallelism, allocate_work_folder
from tillroll.sources.tables import SnapshotTable


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV export for missing or unknown columns, ragged records and duplicate delivery."""
    return audit_csv_files(csv_files(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank, padded, unparseable and distinct values in each of the eight raw fields."""
    return quality.profile_fields(invoice_lines(spark, data_dir))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected lines separately, and return the rejected lines with their reasons."""
    table = SnapshotTable(spark, allocate_work_folder(spark, "quarantine"))
    write_accepted_and_rejected(invoice_lines(spark, data_dir), table)
    rejected = table.read().filter("verdict = 'rejected'")
    return rejected.select("line_id", "reason", *LINE_KEY, "quantity", "unit_price")


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys, distinguishing exact duplicates from conflicting records."""
    return quality.find_duplicate_conflicts(invoice_lines(spark, data_dir))


def inconsistent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines differ in customer, country or timestamp, which splits them across report rows."""
    return cast_decimals_to_double(
        orders.find_inconsistent_invoices(clean_sales(invoice_lines(spark, data_dir)))
    )


def late_sales_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the late sales and revenue that windowed aggregations would drop at watermark delays up to 30 days."""
    return cast_decimals_to_double(
        delays.summarize_late_sales(clean_sales(invoice_lines(spark, data_dir)))
    )


def late_resends_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicates that streaming deduplication could miss with state retention of up to 30 days."""
    return delays.summarize_late_duplicates(invoice_lines(spark, data_dir))


def replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that were appended more than once and report how much they inflate the KPIs."""
    return cast_decimals_to_double(
        audits.find_replayed_batches(stored(spark, data_dir, KPIS.table))
    )


def reconcile_stored_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the revenue in each of the eight stored tables against the deduplicated sales."""
    partials = {
        STORED_TABLES[mart.table]: (mart, stored(spark, data_dir, mart.table))
        for mart in MARTS
    }
    return audits.reconcile_revenue(
        STORED_TRANSACTIONS, stored(spark, data_dir), partials
    )


def rollup_drift_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the dashboard's customer counts and averages deviate from the exact values, per country."""
    return audits.compute_rollup_drift(
        stored(spark, data_dir, BY_COUNTRY.table), stored(spark, data_dir)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that appear in at least 0.2% of the raw lines, using bounded memory."""
    return estimates.find_frequent_values(
        invoice_lines(spark, data_dir), ["customer_id", "stock_code"]
    )
