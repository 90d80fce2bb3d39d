"""Per-load partial aggregates that can be stored and merged later without rescanning the line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import mean, safe_divide
from tillroll.functions.sketches import distinct_sketch
from tillroll.operators import marts
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.running import with_global_running_sums
from tillroll.session import ROWS_PER_TASK, materialize, tasks_sized_for

_GROUP_KEY = ["country", "month_start"]


def _group_by_load(transactions: DataFrame):
    """Group by load date (the date of `inserted_at`), country and sale month."""
    return transactions.groupBy(
        F.to_date("inserted_at").alias("load_date"),
        "country",
        month_start("invoice_date").alias("month_start"),
    )


def compute_load_totals(transactions: DataFrame) -> DataFrame:
    """Compute counts, sums, min and max per load, country and month. Averages are derived in the rollup."""
    return _group_by_load(transactions).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
    )


def roll_up_totals(totals: DataFrame) -> DataFrame:
    """Merge the output of `compute_load_totals` into exact metrics per country and month."""
    return totals.groupBy(_GROUP_KEY).agg(
        F.count_distinct("load_date").alias("load_count"),
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        safe_divide(F.sum("revenue"), F.sum("line_count")).alias("avg_amount"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
    )


def build_load_sketches(transactions: DataFrame) -> DataFrame:
    """Count lines and build an HLL sketch of customer IDs per load, country and month."""
    return _group_by_load(transactions).agg(
        F.count("*").alias("line_count"),
        distinct_sketch("customer_id").alias("customers"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers at four grouping levels from the output of `build_load_sketches`.

    `rollup_level` is 0 for country and month, 1 for country, 2 for month and 3 for the grand total.
    """
    cube = sketches.cube(_GROUP_KEY).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    return cube.select("rollup_level", *_GROUP_KEY, "line_count", "approx_customers")


def compact_products(product_partials: DataFrame) -> DataFrame:
    """Compact partial aggregates to one row per load month and product; `batch_rows` counts the merged rows."""
    load_month = month_start("inserted_at").alias("load_month")
    return product_partials.groupBy(load_month, *marts.BY_PRODUCT.key).agg(
        F.count("*").alias("batch_rows"),
        F.sum("total_qty_sold").alias("total_qty_sold"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("unique_buyers").alias("unique_buyers"),
        F.max("countries_reached").alias("countries_reached"),
        mean("avg_unit_price").alias("avg_unit_price"),
    )


def compute_kpis_per_batch(
    lines: DataFrame, batch_size: int, lines_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute the KPI rows a stream would have written with micro-batches of `batch_size` lines."""
    with tasks_sized_for(lines.sparkSession, lines.count(), lines_per_task):
        numbered = with_global_running_sums(
            lines.select("line_id"), ["line_id"], {"place": F.lit(1)}
        )
        batch_ids = numbered.selectExpr(
            "line_id", f"(place - 1) DIV {batch_size:d} AS batch_id"
        )
        sales = clean_sales(lines).join(batch_ids.hint("merge"), "line_id")
        # Distinct counts expand each row; partial aggregation only collapses the copies if a task has the whole batch.
        return materialize(
            marts.KPIS.summarize(sales.repartition("batch_id"), per=["batch_id"])
        )
