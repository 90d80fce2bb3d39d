"""Anonymize customers inactive beyond the retention period while preserving all sales."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import IS_KNOWN_CUSTOMER
from tillroll.schemas import UNKNOWN_CUSTOMER
from tillroll.session import run_concurrently
from tillroll.sources.scratch import Scratch
from tillroll.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionResult:
    """Counts of customers and rows affected by a retention run."""

    customers_expired: int
    rows_changed: int
    rows_deleted: int


def find_inactive_customers(
    transactions_df: DataFrame, customers_df: DataFrame, retention_days: int
) -> DataFrame:
    """Return known customers inactive for over `retention_days` as of the last load, with row counts per table.

    Undated sales fall back to `inserted_at`. Customers with no activity timestamp are never expired.
    """
    last_load_day = transactions_df.selectExpr(
        "unix_date(date(max(inserted_at)))"
    ).first()[0]
    activity_df = transactions_df.selectExpr(
        "customer_id",
        "coalesce(invoice_date, inserted_at) AS active_at",
        "true AS is_sale",
    ).union(customers_df.selectExpr("customer_id", "last_purchase_date", "false"))
    return (
        activity_df.filter(IS_KNOWN_CUSTOMER)
        .groupBy("customer_id")
        .agg(
            F.expr("unix_date(date(max(active_at))) AS last_day"),
            F.expr("count_if(is_sale) AS sales"),
            F.expr("count_if(NOT is_sale) AS summaries"),
        )
        .filter(F.col("last_day") + retention_days < F.lit(last_load_day))
    )


def expire_customers(
    transactions_df: DataFrame,
    customers_df: DataFrame,
    transactions_target: SnapshotTable,
    customers_target: SnapshotTable,
    retention_days: int = 365,
) -> RetentionResult:
    """Publish both tables, anonymizing inactive customers' sales and deleting their summary rows."""
    spark = transactions_df.sparkSession
    with Scratch(spark) as scratch:
        expired_df = scratch.table(
            find_inactive_customers(transactions_df, customers_df, retention_days)
        )
        guest_lookup_df = expired_df.select(
            "customer_id", F.lit(UNKNOWN_CUSTOMER).alias("guest")
        )
        anonymized_df = transactions_df.join(guest_lookup_df, "customer_id", "left")
        anonymized_df = anonymized_df.withColumn(
            "customer_id", F.coalesce("guest", "customer_id")
        )
        output_dfs = {
            transactions_target: anonymized_df.select(transactions_df.columns),
            customers_target: customers_df.join(
                expired_df, "customer_id", "left_anti"
            ).select(customers_df.columns),
        }

        def publish_and_verify(table: SnapshotTable) -> None:
            table.replace(output_dfs[table])
            if not table.read().join(expired_df, "customer_id", "left_semi").isEmpty():
                raise RuntimeError(
                    f"{table.folder.path} still holds an expired customer."
                )

        run_concurrently(spark, publish_and_verify, output_dfs)
        result = RetentionResult(
            *expired_df.selectExpr(
                "count(*)", "zeroifnull(sum(sales))", "zeroifnull(sum(summaries))"
            ).first()
        )
    log.info("Retention of %d days: %s", retention_days, result)
    return result
