"""The eight dashboard datasets: one of line items and seven ranked or sorted aggregates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_fields, first_of_month, french_weekday
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators import marts

# Row limits for the dashboard's line item, product and customer datasets.
LINE_LIMIT = 100_000
PRODUCT_LIMIT = 200
CUSTOMER_LIMIT = 500

LINES_DATASET = "bi_transactions"
_LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "total_amount",
    "customer_id",
    "country",
    "sale_year",
    "sale_month",
    "day_of_week",
    "hour_of_day",
)


def build_line_dataset(transactions: DataFrame, limit: int | None = None) -> DataFrame:
    """Return positive-amount transactions with calendar fields, optionally capped at `limit` arbitrary rows.

    In this dataset only, `day_of_week` runs from 0 (Sunday) to 6 (Saturday).
    """
    calendar_cols = calendar_fields("invoice_date")
    calendar_cols["day_of_week"] -= 1
    id_cols = ["row_id"] if "row_id" in transactions.columns else []
    lines = transactions.filter(F.col("total_amount") > 0).withColumns(calendar_cols)
    lines = lines.select(*id_cols, *_LINE_COLUMNS)
    # A single task scans splits sequentially and stops at the limit; parallel tasks would each shuffle `limit` rows.
    return lines if limit is None else lines.coalesce(1).limit(limit)


def with_sort_order(
    df: DataFrame, order_by: list[Column], limit: int | None = None
) -> DataFrame:
    """Add a 1-based row number, `sort_no`, to an aggregated report.

    The window runs in a single partition, so high-cardinality reports need a `limit`, which each
    task applies locally first.
    """
    limited = df if limit is None else df.orderBy(order_by).limit(limit)
    return limited.withColumn("sort_no", F.row_number().over(Window.orderBy(order_by)))


@dataclass(frozen=True)
class Dataset:
    """A dashboard view of one mart, sorted by descending revenue or by ascending key."""

    name: str
    mart: marts.Mart
    by_revenue: bool = False
    limit: int | None = None

    def from_partials(self, partials: DataFrame) -> DataFrame:
        """Build the dataset from stored per-batch aggregates. Customers are counted once per batch."""
        return self._shown(self.mart.combine(partials))

    def from_sales(self, sales: DataFrame) -> DataFrame:
        """Build the dataset directly from sales, with exact means and distinct counts."""
        return self._shown(self.mart.summarize(sales))

    def _shown(self, df: DataFrame) -> DataFrame:
        order_by = [F.asc_nulls_last(name) for name in self.mart.key]
        if self.by_revenue:
            revenue_col = self.mart.column_of(marts.REVENUE)
            df = df.withColumn(revenue_col, F.round(revenue_col, 2))
            order_by.insert(0, F.desc(revenue_col))
        if order_by:
            df = with_sort_order(df, order_by, self.limit)
        return cast_decimals_to_double(self._labelled(df))

    def _labelled(self, df: DataFrame) -> DataFrame:
        if self.mart is marts.BY_WEEKDAY:
            return df.select(french_weekday("day_of_week").alias("jour"), "*")
        if self.mart is marts.BY_MONTH:
            year, month, *measure_cols = df.columns
            return df.select(
                year,
                month,
                first_of_month(year, month).alias("date_mois"),
                *measure_cols,
            )
        return df


KPIS = Dataset("bi_kpis", marts.KPIS)
COUNTRIES = Dataset("bi_country", marts.BY_COUNTRY, by_revenue=True)
TOP_PRODUCTS = Dataset(
    "bi_top_products", marts.BY_PRODUCT, by_revenue=True, limit=PRODUCT_LIMIT
)
MONTHS = Dataset("bi_month", marts.BY_MONTH)
HOURS = Dataset("bi_hour", marts.BY_HOUR)
WEEKDAYS = Dataset("bi_dayofweek", marts.BY_WEEKDAY)
TOP_CUSTOMERS = Dataset(
    "bi_top_customers", marts.BY_CUSTOMER, by_revenue=True, limit=CUSTOMER_LIMIT
)
DATASETS = (KPIS, COUNTRIES, TOP_PRODUCTS, MONTHS, HOURS, WEEKDAYS, TOP_CUSTOMERS)
