"""Consistency and reconciliation checks across the stored tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.money import HIGH_PRECISION_DECIMAL, safe_divide
from tillroll.operators import marts
from tillroll.operators.cleaning import IS_KNOWN_CUSTOMER
from tillroll.operators.stored import deduplicate_transactions

_TOTAL_TYPE = DecimalType(24, 2)


def find_replayed_batches(kpi_rows: DataFrame) -> DataFrame:
    """Return batches with duplicate KPI rows, and how much the rows after the earliest inflate the totals."""
    revenue = F.col("total_revenue").cast(HIGH_PRECISION_DECIMAL)
    earliest = F.min(
        F.struct("computed_at", "total_transactions", revenue.alias("revenue"))
    )
    return (
        kpi_rows.groupBy("batch_id")
        .agg(
            F.count("*").alias("copies"),
            (F.sum("total_transactions") - earliest["total_transactions"]).alias(
                "surplus_transactions"
            ),
            (F.sum(revenue) - earliest["revenue"]).alias("surplus_revenue"),
            F.min("computed_at").alias("first_computed_at"),
            F.max("computed_at").alias("last_computed_at"),
        )
        .filter(F.col("copies") > 1)
    )


def reconcile_revenue(
    transactions_name: str,
    transactions: DataFrame,
    partials: Mapping[str, tuple[marts.Mart, DataFrame]],
) -> DataFrame:
    """Compare the revenue in each named table with that of the deduplicated transactions."""

    def sum_amount(amount: Column) -> Column:
        return F.zeroifnull(F.sum(amount.cast(_TOTAL_TYPE))).cast(_TOTAL_TYPE)

    def aggregate_revenue(
        table_name: str, df: DataFrame, revenue_col: str, known_only: bool
    ) -> DataFrame:
        return df.agg(
            F.lit(table_name).alias("table_name"),
            sum_amount(F.col(revenue_col)).alias("stored_revenue"),
            F.lit(known_only).alias("known_only"),
        )

    table_totals = [
        aggregate_revenue(transactions_name, transactions, "total_amount", False)
    ] + [
        aggregate_revenue(
            table_name, df, mart.column_of(marts.REVENUE), mart.known_customers_only
        )
        for table_name, (mart, df) in partials.items()
    ]
    amount = F.col("total_amount")
    source_totals = deduplicate_transactions(transactions).agg(
        sum_amount(amount).alias("everyone"),
        sum_amount(F.when(F.expr(IS_KNOWN_CUSTOMER), amount)).alias("known"),
    )
    expected = source_totals.select(
        F.stack(F.lit(2), F.lit(False), "everyone", F.lit(True), "known").alias(
            "known_only", "expected_revenue"
        )
    )
    difference = (F.col("stored_revenue") - F.col("expected_revenue")).cast(_TOTAL_TYPE)
    return (
        reduce(DataFrame.unionByName, table_totals)
        .join(expected, "known_only")
        .drop("known_only")
        .withColumns({"difference": difference, "agrees": difference == 0})
    )


def compute_rollup_drift(
    country_partials: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compare the dashboard's customer count and average order value per country with the exact values."""

    def select_with_prefix(prefix: str, metrics: DataFrame) -> DataFrame:
        return metrics.select(
            F.col("country").alias(f"{prefix}_country"),
            F.col("unique_customers").alias(f"{prefix}_customers"),
            F.col("avg_order_value").alias(f"{prefix}_avg"),
        )

    reported = select_with_prefix(
        "reported", marts.BY_COUNTRY.combine(country_partials)
    )
    expected = select_with_prefix(
        "true", marts.BY_COUNTRY.summarize(deduplicate_transactions(transactions))
    )
    return reported.join(
        expected, F.equal_null("reported_country", "true_country"), "full"
    ).select(
        F.coalesce("reported_country", "true_country").alias("country"),
        "reported_customers",
        "true_customers",
        safe_divide("reported_customers", "true_customers").alias("customer_ratio"),
        "reported_avg",
        "true_avg",
        safe_divide("reported_avg", "true_avg").alias("avg_ratio"),
    )
