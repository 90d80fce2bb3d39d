"""Incremental updates and compaction of stored tables. All of these jobs are idempotent."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import HIGH_PRECISION_DECIMAL, safe_divide
from tillroll.operators import marts
from tillroll.operators.keys import exclude_existing_keys
from tillroll.operators.summaries import compact_products
from tillroll.schemas import LINE_KEY
from tillroll.session import materialize, run_concurrently
from tillroll.sources.tables import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)

UPDATABLE_COLUMNS = ("quantity", "unit_price", "total_amount")


def insert_missing(sales_df: DataFrame, target: BatchTable) -> None:
    """Append sales whose business key is not already in the target."""
    target.append(exclude_existing_keys(sales_df, target.read(), LINE_KEY))


def upsert_corrections(sales_df: DataFrame, target: KeyedTable) -> None:
    """Update the quantity, price and amount of matching lines, and insert unmatched lines.

    `sales_df` must have one row per key. Only new or changed rows are written, with the change type in `outcome`.
    """
    non_key_cols = [name for name in sales_df.columns if name not in LINE_KEY]
    existing_df = target.read().select(*LINE_KEY, F.struct(*non_key_cols).alias("held"))
    existing_row = F.col("held")
    has_changed = F.struct(*UPDATABLE_COLUMNS) != F.struct(
        *(existing_row[name].alias(name) for name in UPDATABLE_COLUMNS)
    )
    preserved_cols = {
        name: F.when(existing_row.isNull(), F.col(name)).otherwise(existing_row[name])
        for name in non_key_cols
        if name not in UPDATABLE_COLUMNS
    }
    target.upsert(
        sales_df.join(existing_df, LINE_KEY, "left")
        .withColumns(
            {
                "outcome": F.when(existing_row.isNull(), "inserted").when(
                    has_changed, "updated"
                ),
                **preserved_cols,
            }
        )
        .filter(F.col("outcome").isNotNull())
        .drop("held")
    )


def merge_into_partitions(sales_df: DataFrame, target: PartitionedTable) -> None:
    """Insert sales whose key is not in any target partition, rewriting only the affected partitions."""
    existing_df = target.read().drop("version")
    new_df = materialize(exclude_existing_keys(sales_df, existing_df, LINE_KEY))
    partition_col = F.col(target.column)
    # Collect one value per partition; filtering on literals enables partition pruning.
    affected_partitions = [
        row[0] for row in new_df.select(partition_col).distinct().collect()
    ]
    if affected_partitions:
        is_affected = partition_col.isin(affected_partitions) | (
            partition_col.isNull() & F.lit(None in affected_partitions)
        )
        target.replace_partitions(existing_df.filter(is_affected).unionByName(new_df))


class CustomerLedger:
    """Running totals per known customer and country, updated incrementally from batches of sales.

    Each batch's new sales are persisted first, and the totals are versioned by the last batch ID
    they include. No sale is double-counted or lost, even if a run fails partway through.
    """

    _SUMS = ("total_spent", "total_orders", "total_units_bought")
    _RECORDED = (
        *LINE_KEY,
        "customer_id",
        "country",
        "quantity",
        "total_amount",
        "invoice_date",
    )

    def __init__(self, spark: SparkSession, path: str):
        self._totals = SnapshotTable(spark, f"{path}/totals")
        self._deliveries = BatchTable(spark, f"{path}/deliveries")

    def seed(self, customer_partials_df: DataFrame) -> None:
        """Initialize the totals from per-batch customer aggregates, unless already initialized."""
        if not self._totals.numbers():
            initial_df = self._entries(
                marts.BY_CUSTOMER.combine(customer_partials_df), F.lit(0)
            )
            self._totals.replace(self._summed(initial_df), 0)

    def add(self, sales_df: DataFrame, seeded_from: DataFrame) -> None:
        """Add sales to the totals, skipping keys already in an earlier batch or in `seeded_from`."""
        sales_df = exclude_existing_keys(
            sales_df.select(*self._RECORDED), seeded_from, LINE_KEY
        )
        if self._deliveries.exists():
            sales_df = exclude_existing_keys(
                sales_df, self._deliveries.read(), LINE_KEY
            )
        last_applied_id = self._totals.last_number()
        batch_id = max(self._deliveries.last_number(), last_applied_id) + 1
        self._deliveries.append(sales_df, batch_id)
        pending_df = self._deliveries.read().filter(F.col("batch_id") > last_applied_id)
        increments_df = self._entries(
            marts.BY_CUSTOMER.summarize(pending_df), F.col("total_orders")
        )
        self._totals.replace(
            self._summed(self.read().unionByName(increments_df)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current totals; `new_lines` counts the sales added since the ledger was seeded."""
        return self._totals.read()

    @staticmethod
    def _entries(aggregates_df: DataFrame, new_lines: Column) -> DataFrame:
        total_spent = F.col("total_spent").cast(HIGH_PRECISION_DECIMAL)
        return aggregates_df.withColumns(
            {"total_spent": total_spent, "new_lines": new_lines}
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*marts.BY_CUSTOMER.key).agg(
            *(F.sum(name).alias(name) for name in self._SUMS),
            safe_divide(F.sum("total_spent"), F.sum("total_orders")).alias(
                "avg_order_value"
            ),
            F.max("last_purchase_date").alias("last_purchase_date"),
            F.sum("new_lines").alias("new_lines"),
        )


def compact_product_table(
    product_partials_df: DataFrame, target: SnapshotTable
) -> None:
    """Publish the compacted product table after verifying that its totals match the original."""
    compacted_df = materialize(compact_products(product_partials_df))

    def compute_totals(df: DataFrame):
        price_sum = F.zeroifnull(F.sum(F.col("avg_unit_price") * F.col("batch_rows")))
        sum_exprs = map(
            F.sum, ("batch_rows", "total_qty_sold", "total_revenue", "unique_buyers")
        )
        return df.agg(price_sum, F.max("countries_reached"), *sum_exprs).first()

    original_df = product_partials_df.withColumn("batch_rows", F.lit(1))
    before, after = run_concurrently(
        compacted_df.sparkSession, compute_totals, [original_df, compacted_df]
    )
    if before[1:] != after[1:] or not math.isclose(
        before[0], after[0], rel_tol=1e-6, abs_tol=1e-6
    ):
        raise RuntimeError(
            f"Compaction would change the totals from {before} to {after}."
        )
    target.replace(compacted_df)
