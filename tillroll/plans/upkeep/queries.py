"""Queries that modify stored tables. Each runs on a copy because the inputs are read-only."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import HIGH_PRECISION_DECIMAL, cast_decimals_to_double
from tillroll.jobs import upkeep
from tillroll.jobs.retention import expire_customers
from tillroll.jobs.star_schema import StarSchema
from tillroll.operators import marts, summaries
from tillroll.operators.cleaning import clean_sales, get_latest_valid_sales
from tillroll.operators.stored import (
    to_sales_schema,
    deduplicate_with_counts,
    deduplicate_transactions,
)
from tillroll.plans.inputs import invoice_lines, read_table, stored
from tillroll.schemas import LINE_KEY, SALE_SCHEMA
from tillroll.session import run_concurrently, allocate_work_folder
from tillroll.sources.tables import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)

# Per-batch table -> (mart that defines its measures, grouping columns, columns that give the write order).
_TAGGED_TABLES = {
    "country_batches": (marts.BY_COUNTRY, marts.BY_COUNTRY.key, ["row_id"]),
    "product_batches": (marts.BY_PRODUCT, marts.BY_PRODUCT.key, ["row_id"]),
    "kpi_partials": (
        marts.KPIS,
        [],
        ["computed_at", "total_transactions", "total_revenue"],
    ),
    "month_batches": (marts.BY_MONTH, marts.BY_MONTH.key, ["row_id"]),
    "slot_batches": (marts.BY_HOUR, ["report", "slot"], ["row_id"]),
    "customer_batches": (marts.BY_CUSTOMER, marts.BY_CUSTOMER.key, ["row_id"]),
}


def _load_stored_and_new_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return stored and newly cleaned sales in a common schema, tagged with `origin` and `source_id`."""

    def tag_with_origin(sales_df: DataFrame, origin: str, id_column: str) -> DataFrame:
        return sales_df.select(
            F.lit(origin).alias("origin"),
            F.col(id_column).alias("source_id"),
            *SALE_SCHEMA.names,
        )

    return (
        tag_with_origin(to_sales_schema(stored(spark, data_dir)), "stored", "row_id"),
        tag_with_origin(clean_sales(invoice_lines(spark, data_dir)), "new", "line_id"),
    )


def merge_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new sales that are missing from the transactions table, and return the table."""
    stored_df, new_df = _load_stored_and_new_sales(spark, data_dir)
    target = BatchTable(spark, allocate_work_folder(spark, "merged"))
    target.append(stored_df)
    upkeep.insert_missing(new_df, target)
    value_columns = ("quantity", "invoice_date", "total_amount")
    return cast_decimals_to_double(
        target.read().select("origin", "source_id", *LINE_KEY, *value_columns)
    )


def upsert_corrected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid version of each invoice line into the transactions table, and return the table."""
    target = KeyedTable(spark, allocate_work_folder(spark, "corrected"), LINE_KEY)
    stored_df = to_sales_schema(deduplicate_transactions(stored(spark, data_dir)))
    target.seed(
        stored_df.select(*SALE_SCHEMA.names, F.lit("unchanged").alias("outcome"))
    )
    upkeep.upsert_corrections(
        get_latest_valid_sales(invoice_lines(spark, data_dir)).select(
            SALE_SCHEMA.names
        ),
        target,
    )
    return cast_decimals_to_double(
        target.read().select(*LINE_KEY, *upkeep.UPDATABLE_COLUMNS, "outcome")
    )


def upsert_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sales that aren't stored yet into the running totals, with one row per customer and country."""
    ledger = upkeep.CustomerLedger(
        spark, allocate_work_folder(spark, "customer-ledger")
    )
    ledger.seed(stored(spark, data_dir, marts.BY_CUSTOMER.table))
    ledger.add(
        clean_sales(invoice_lines(spark, data_dir)), seeded_from=stored(spark, data_dir)
    )
    return cast_decimals_to_double(ledger.read())


def remove_replayed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the transactions table without duplicates from replayed batches, and return it."""
    target = SnapshotTable(spark, allocate_work_folder(spark, "repaired"))
    target.replace(deduplicate_with_counts(stored(spark, data_dir)))
    return target.read().drop("description", "unit_price", "country")


def remove_replayed_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the six per-batch tables by batch and group, and return the union of the results."""

    def deduplicate_table(name: str) -> DataFrame:
        mart, group_by, order_by = _TAGGED_TABLES[name]
        target = SnapshotTable(spark, allocate_work_folder(spark, name))
        target.replace(
            deduplicate_with_counts(
                read_table(spark, data_dir, name), ["batch_id", *group_by], order_by
            )
        )
        return target.read().selectExpr(
            f"'{name}' AS table_name",
            "batch_id",
            "bigint(NULL) AS row_id" if mart is marts.KPIS else "row_id",
            f"double({mart.column_of(marts.REVENUE)}) AS revenue",
            f"bigint({mart.column_of(marts.LINES) or 'NULL'}) AS line_count",
            "copies_removed",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, deduplicate_table, _TAGGED_TABLES),
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored sales as a fact table and four dimensions, and return the facts joined to the dimensions."""
    star_schema = StarSchema(spark, allocate_work_folder(spark, "star"))
    star_schema.build(stored(spark, data_dir))
    return star_schema.read()


def expire_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the IDs of customers inactive for a year from both tables, and return the remaining totals per ID."""
    sales, partials = (
        SnapshotTable(spark, allocate_work_folder(spark, name))
        for name in ("sales", "customers")
    )
    expire_customers(
        stored(spark, data_dir),
        stored(spark, data_dir, marts.BY_CUSTOMER.table),
        sales,
        partials,
    )
    combined_df = sales.read().unionByName(partials.read(), allowMissingColumns=True)
    return cast_decimals_to_double(
        combined_df.groupBy("customer_id").agg(
            F.count("total_amount").alias("line_count"),
            F.zeroifnull(F.sum("total_amount")).alias("revenue"),
            F.count("total_spent").alias("partial_rows"),
            F.zeroifnull(
                F.sum(F.col("total_spent").cast(HIGH_PRECISION_DECIMAL))
            ).alias("total_spent"),
        )
    )


def compact_product_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the per-batch product table to one row per product and load month, preserving its totals."""
    target = SnapshotTable(spark, allocate_work_folder(spark, "compact-products"))
    upkeep.compact_product_table(
        stored(spark, data_dir, marts.BY_PRODUCT.table), target
    )
    return cast_decimals_to_double(target.read())


def rebuild_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new sales into a month-partitioned table; return each month's totals and whether it was rewritten."""
    month = month_start("invoice_date")
    stored_df, new_df = (
        df.withColumn("month_start", month)
        for df in _load_stored_and_new_sales(spark, data_dir)
    )
    target = PartitionedTable(
        spark, allocate_work_folder(spark, "by-month"), "month_start"
    )
    target.replace_partitions(stored_df)
    initial_version = target.last_number()
    upkeep.merge_into_partitions(new_df, target)
    monthly_df = (
        target.read()
        .groupBy("month_start")
        .agg(
            F.count_if(F.col("origin") == "stored").alias("stored_lines"),
            F.count_if(F.col("origin") == "new").alias("added_lines"),
            F.sum("total_amount").alias("revenue"),
            (F.max("version") > initial_version).alias("rewritten"),
        )
    )
    return cast_decimals_to_double(monthly_df)


def mergeable_partials_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store partial aggregates per load, and roll them up to exact monthly metrics per country."""
    totals_table = BatchTable(spark, allocate_work_folder(spark, "load-totals"))
    totals_table.append(summaries.compute_load_totals(stored(spark, data_dir)))
    return cast_decimals_to_double(summaries.roll_up_totals(totals_table.read()))


def sketch_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customer sketches per load, and estimate distinct customers by country and month."""
    sketches_table = BatchTable(spark, allocate_work_folder(spark, "load-sketches"))
    sketches_table.append(summaries.build_load_sketches(stored(spark, data_dir)))
    return summaries.roll_up_sketches(sketches_table.read())
