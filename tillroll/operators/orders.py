"""Order-level metrics that complement the marts' line-level measures."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import mean
from tillroll.operators.running import compute_exact_percentiles
from tillroll.session import materialize


def compute_invoice_totals(sales: DataFrame) -> DataFrame:
    """Return each invoice's totals, the customer on its first line and the product on its highest-value line."""
    amount_desc_key = F.struct(-F.col("total_amount"), "line_id")
    return sales.groupBy("invoice_no").agg(
        F.min_by("customer_id", "line_id").alias("customer_id"),
        F.min_by("country", "line_id").alias("country"),
        F.min("invoice_date").alias("invoice_date"),
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("invoice_amount"),
        F.min_by("stock_code", amount_desc_key).alias("top_stock_code"),
    )


def find_inconsistent_invoices(sales: DataFrame) -> DataFrame:
    """Find invoices whose lines differ in customer, country or invoice date; null counts as a value."""
    header_count_aliases = {
        "customer_id": "customer_count",
        "country": "country_count",
        "invoice_date": "date_count",
    }
    versions = sales.groupBy("invoice_no", *header_count_aliases).agg(
        F.count("*").alias("lines"), F.sum("total_amount").alias("amount")
    )
    return (
        versions.groupBy("invoice_no")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("amount").alias("invoice_amount"),
            *(
                F.count_distinct(F.struct(column)).alias(name)
                for column, name in header_count_aliases.items()
            ),
        )
        .filter(F.greatest(*header_count_aliases.values()) > 1)
    )


def compute_order_values_by_country(transactions: DataFrame) -> DataFrame:
    """Compute the order count and the mean, exact median and 90th percentile order value per country."""
    orders = materialize(
        transactions.groupBy("country", "invoice_no")
        .agg(F.count("*").alias("lines"), F.sum("total_amount").alias("value"))
        .drop("invoice_no")
    )
    means = orders.groupBy("country").agg(
        F.count("*").alias("order_count"),
        mean("lines").alias("avg_lines"),
        mean("value").alias("avg_value"),
    )
    quantiles = {"median_value": Fraction(1, 2), "p90_value": Fraction(9, 10)}
    percentiles = compute_exact_percentiles(orders, ["country"], "value", quantiles)
    percentiles = percentiles.withColumnRenamed("country", "of_country")
    return means.join(percentiles, F.equal_null("country", "of_country")).drop(
        "of_country"
    )
