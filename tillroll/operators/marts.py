"""Shared definitions of the seven sales marts.

Each definition aggregates either a micro-batch or the full history, and specifies how the dashboard
rolls up stored per-batch aggregates. Rollups are exact only for sums, counts and maxima: distinct
counts are combined by sum or max, and means are averaged without weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import HIGH_PRECISION_DECIMAL, MEAN_SQL_TEMPLATE
from tillroll.operators.cleaning import IS_KNOWN_CUSTOMER

SUM, MAX = "sum({0})", "max({0})"


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate over sales and its batch rollup template (None omits it from the rollup)."""

    of_sales: str
    of_batches: str | None


REVENUE = Measure("sum(total_amount)", SUM)
UNITS = Measure("sum(quantity)", SUM)
LINES = Measure("count(*)", SUM)
MEAN_AMOUNT = Measure(MEAN_SQL_TEMPLATE.format("total_amount"), MEAN_SQL_TEMPLATE)
MEAN_PRICE = Measure(MEAN_SQL_TEMPLATE.format("unit_price"), MEAN_SQL_TEMPLATE)
MAX_AMOUNT = Measure("max(total_amount)", MAX)
MIN_AMOUNT = Measure("min(total_amount)", None)
LAST_SALE = Measure("max(invoice_date)", MAX)
CUSTOMERS = Measure("count(DISTINCT customer_id)", SUM)
COUNTRIES = Measure("count(DISTINCT country)", MAX)
PRODUCTS = Measure("count(DISTINCT stock_code)", MAX)
REVENUE_PER_CUSTOMER = Measure(
    f"try_divide(double({REVENUE.of_sales}), {CUSTOMERS.of_sales})", MEAN_SQL_TEMPLATE
)


@dataclass(frozen=True)
class Mart:
    """A sales aggregate defined by its target table, grouping key and measures by column name."""

    table: str
    key: Sequence[str]
    measures: dict[str, Measure]
    known_customers_only: bool = False

    @property
    def summed(self) -> list[str]:
        """The columns that the dashboard sums across batches."""
        return [
            name for name, measure in self.measures.items() if measure.of_batches == SUM
        ]

    def column_of(self, measure: Measure) -> str | None:
        """Return the column name for `measure`, or None if this mart does not include it."""
        return next(
            (name for name, candidate in self.measures.items() if candidate == measure),
            None,
        )

    def summarize(self, sales: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Compute exact aggregates, grouped by the mart's key and any extra columns in `per`."""
        agg_exprs = (
            F.expr(f"{measure.of_sales} AS {name}")
            for name, measure in self.measures.items()
        )
        return self._covered(sales).groupBy(*per, *self.key).agg(*agg_exprs)

    def combine(self, partials: DataFrame) -> DataFrame:
        """Roll up stored per-batch aggregates to one row per group, using the dashboard's rules."""
        revenue_col = self.column_of(REVENUE)
        if dict(partials.dtypes)[revenue_col] == "double":
            partials = partials.withColumn(
                revenue_col, F.col(revenue_col).cast(HIGH_PRECISION_DECIMAL)
            )
        agg_exprs = (
            F.expr(f"{measure.of_batches.format(name)} AS {name}")
            for name, measure in self.measures.items()
            if measure.of_batches
        )
        return self._covered(partials).groupBy(*self.key).agg(*agg_exprs)

    def _covered(self, df: DataFrame) -> DataFrame:
        return df.filter(IS_KNOWN_CUSTOMER) if self.known_customers_only else df


# Dashboards depend on these table and column names. Invoice, transaction and order counts all
# count line items, and order and basket values are per line item.
TRANSACTIONS_TABLE = "retail_transactions"
BY_COUNTRY = Mart(
    "sales_by_country",
    ["country"],
    {
        "total_revenue": REVENUE,
        "invoice_count": LINES,
        "avg_order_value": MEAN_AMOUNT,
        "unique_customers": CUSTOMERS,
        "total_units_sold": UNITS,
    },
)
BY_PRODUCT = Mart(
    "sales_by_product",
    ["stock_code", "description"],
    {
        "total_qty_sold": UNITS,
        "total_revenue": REVENUE,
        "avg_unit_price": MEAN_PRICE,
        "unique_buyers": CUSTOMERS,
        "countries_reached": COUNTRIES,
    },
)
KPIS = Mart(
    "kpis_global",
    [],
    {
        "total_revenue": REVENUE,
        "total_transactions": LINES,
        "unique_customers": CUSTOMERS,
        "active_countries": COUNTRIES,
        "unique_products": PRODUCTS,
        "avg_basket_value": MEAN_AMOUNT,
        "max_order_value": MAX_AMOUNT,
        "min_order_value": MIN_AMOUNT,
        "total_units_sold": UNITS,
        "revenue_per_customer": REVENUE_PER_CUSTOMER,
    },
)
BY_HOUR = Mart(
    "sales_by_hour",
    ["hour_of_day"],
    {
        "total_revenue": REVENUE,
        "transaction_count": LINES,
        "avg_order_value": MEAN_AMOUNT,
    },
)
BY_MONTH = Mart(
    "sales_by_month",
    ["sale_year", "sale_month"],
    {
        "total_revenue": REVENUE,
        "invoice_count": LINES,
        "unique_customers": CUSTOMERS,
        "avg_basket_value": MEAN_AMOUNT,
    },
)
BY_WEEKDAY = Mart(
    "sales_by_dayofweek",
    ["day_of_week"],
    {
        "total_revenue": REVENUE,
        "transaction_count": LINES,
        "avg_order_value": MEAN_AMOUNT,
    },
)
BY_CUSTOMER = Mart(
    "customer_stats",
    ["customer_id", "country"],
    {
        "total_spent": REVENUE,
        "total_orders": LINES,
        "avg_order_value": MEAN_AMOUNT,
        "total_units_bought": UNITS,
        "last_purchase_date": LAST_SALE,
    },
    known_customers_only=True,
)
MARTS = (BY_COUNTRY, BY_PRODUCT, KPIS, BY_HOUR, BY_MONTH, BY_WEEKDAY, BY_CUSTOMER)


def get_total_columns(table: str) -> list[str | None]:
    """Return the expressions to sum for a warehouse table's revenue, line count and units (None where absent)."""
    if table == TRANSACTIONS_TABLE:
        return ["total_amount", "1", "quantity"]
    mart = next(mart for mart in MARTS if mart.table == table)
    return [mart.column_of(measure) for measure in (REVENUE, LINES, UNITS)]
