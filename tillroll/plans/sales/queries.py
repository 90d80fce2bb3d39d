"""Queries that clean all raw invoice lines and aggregate them."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import utc_now
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators import estimates, marts, orders, products, returns
from tillroll.operators.cleaning import clean_movements, clean_sales
from tillroll.operators.summaries import compute_kpis_per_batch
from tillroll.plans.inputs import invoice_lines
from tillroll.session import allocate_work_folder
from tillroll.sources.tables import SnapshotTable
from tillroll.sources.topics import DEFAULT_BATCH_LIMIT


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(invoice_lines(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, line count, average line amount, distinct customers and units per country."""
    return cast_decimals_to_double(marts.BY_COUNTRY.summarize(_sales(spark, data_dir)))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue, average price, and distinct customers and countries per product and description."""
    return cast_decimals_to_double(marts.BY_PRODUCT.summarize(_sales(spark, data_dir)))


def kpis_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten business KPIs over all sales."""
    return cast_decimals_to_double(marts.KPIS.summarize(_sales(spark, data_dir)))


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, line count and average line amount per hour of day; undated sales are grouped under null."""
    return cast_decimals_to_double(marts.BY_HOUR.summarize(_sales(spark, data_dir)))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, line count, distinct customers and average line amount per calendar month."""
    return cast_decimals_to_double(marts.BY_MONTH.summarize(_sales(spark, data_dir)))


def sales_by_dayofweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, line count and average line amount per weekday, from 1 (Sunday) to 7."""
    return cast_decimals_to_double(marts.BY_WEEKDAY.summarize(_sales(spark, data_dir)))


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, line count, units and last purchase date per known customer and country."""
    return cast_decimals_to_double(marts.BY_CUSTOMER.summarize(_sales(spark, data_dir)))


def backfill_batch_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the KPI history in a single run, simulating a stream with 1,000 lines per micro-batch."""
    table = SnapshotTable(spark, allocate_work_folder(spark, "kpi-history"))
    history = compute_kpis_per_batch(
        invoice_lines(spark, data_dir), DEFAULT_BATCH_LIMIT
    )
    table.replace(history.withColumn("computed_at", utc_now()))
    return cast_decimals_to_double(table.read().drop("computed_at"))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with its customer, size, value and most expensive product."""
    return cast_decimals_to_double(
        orders.compute_invoice_totals(_sales(spark, data_dir))
    )


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country, with their share of its revenue."""
    return cast_decimals_to_double(
        products.get_top_products_per_country(_sales(spark, data_dir))
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per product, with sketch-based estimates of distinct customers and countries."""
    return cast_decimals_to_double(
        estimates.estimate_product_reach(_sales(spark, data_dir))
    )


def net_sales_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue and return rate per product, using the returns that `clean_sales` filters out."""
    return cast_decimals_to_double(
        returns.compute_net_sales(clean_movements(invoice_lines(spark, data_dir)))
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's most recent prior purchase of that product, if any."""
    return returns.match_to_sales(clean_movements(invoice_lines(spark, data_dir)))
