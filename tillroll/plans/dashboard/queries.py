"""Queries for the dashboard.

The `bi_` queries merge stored per-batch aggregates, so they count a customer once per batch, take
averages of averages, and include replayed batches. The `exact_` queries compute exact metrics from
the deduplicated stored sales.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.jobs.reporting import Dashboard
from tillroll.operators import customers, dashboard
from tillroll.operators.stored import with_calendar_fields, deduplicate_transactions
from tillroll.plans.inputs import stored
from tillroll.session import allocate_work_folder


def _merge_stored_partials(
    dataset: dashboard.Dataset, spark: SparkSession, data_dir: str
) -> DataFrame:
    return dataset.from_partials(stored(spark, data_dir, dataset.mart.table))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_calendar_fields(deduplicate_transactions(stored(spark, data_dir)))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eight datasets and return their control totals (row count and revenue)."""
    published = Dashboard(spark, allocate_work_folder(spark, "dashboard"))
    published.refresh(partial(stored, spark, data_dir), dashboard.LINE_LIMIT)
    return published.control_totals()


def bi_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored sales with a positive amount, plus calendar fields; Sunday is weekday 0."""
    return dashboard.build_line_dataset(stored(spark, data_dir))


def bi_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs aggregated over all stored batches."""
    return _merge_stored_partials(dashboard.KPIS, spark, data_dir)


def bi_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries ranked by revenue."""
    return _merge_stored_partials(dashboard.COUNTRIES, spark, data_dir)


def bi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 products by revenue."""
    return _merge_stored_partials(dashboard.TOP_PRODUCTS, spark, data_dir)


def bi_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by month, with each month's start date."""
    return _merge_stored_partials(dashboard.MONTHS, spark, data_dir)


def bi_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by hour of day."""
    return _merge_stored_partials(dashboard.HOURS, spark, data_dir)


def bi_dayofweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by weekday, with French labels."""
    return _merge_stored_partials(dashboard.WEEKDAYS, spark, data_dir)


def bi_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 (customer, country) pairs by spend, for known customers only."""
    return _merge_stored_partials(dashboard.TOP_CUSTOMERS, spark, data_dir)


def exact_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact KPIs."""
    return dashboard.KPIS.from_sales(_sales(spark, data_dir))


def exact_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries ranked by revenue, with exact averages and distinct customer counts."""
    return dashboard.COUNTRIES.from_sales(_sales(spark, data_dir))


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 products, with exact average prices and distinct counts."""
    return dashboard.TOP_PRODUCTS.from_sales(_sales(spark, data_dir))


def exact_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by month, with exact averages and distinct customer counts."""
    return dashboard.MONTHS.from_sales(_sales(spark, data_dir))


def exact_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by hour of day, with exact averages."""
    return dashboard.HOURS.from_sales(_sales(spark, data_dir))


def exact_dayofweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by weekday, with exact averages."""
    return dashboard.WEEKDAYS.from_sales(_sales(spark, data_dir))


def exact_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 customers, aggregated across countries, with exact order counts and order values."""
    return cast_decimals_to_double(customers.get_top_customers(_sales(spark, data_dir)))
