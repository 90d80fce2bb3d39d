"""Single-pass approximate aggregations with bounded memory per group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sketches import estimate_distinct_count

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# For n values, a quantile's rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Per-partition sketches are merged into this many groups before the final single-task merge.
MERGE_GROUPS = 256


def estimate_product_reach(sales: DataFrame) -> DataFrame:
    """Return exact line counts and revenue per product, with approximate distinct buyers and countries."""
    return sales.groupBy("stock_code").agg(
        F.count("*").alias("line_count"),
        F.sum("total_amount").alias("revenue"),
        estimate_distinct_count("customer_id").alias("approx_buyers"),
        estimate_distinct_count("country").alias("approx_countries"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Return the min, max and approximate quantiles of positive line amounts per country."""
    amount = F.col("total_amount")
    quantiles = F.percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        transactions.filter(amount > 0)
        .groupBy("country")
        .agg(
            F.count("*").alias("line_count"),
            F.min(amount).alias("min_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max(amount).alias("max_amount"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Find the values in each string column with a relative frequency of at least `min_support`.

    Values below half that frequency are never reported; those in between may be.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. Here
    # that is less than `min_support` / 4, the margin between the cutoff and either bound.
    num_counters = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    sketch = F.col("sketch")
    partial_sketches = (
        df.unpivot([], list(columns), "field_name", "value")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("field_name", "merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), F.lit(num_counters)
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged = partial_sketches.groupBy("field_name").agg(
        F.call_function("approx_top_k_combine", sketch, F.lit(num_counters)).alias(
            "sketch"
        ),
        F.sum("rows").alias("rows"),
    )
    top_items = F.call_function("approx_top_k_estimate", sketch, F.lit(top_k))
    return (
        merged.select(
            "field_name",
            "rows",
            F.inline(top_items).alias("field_value", "approx_lines"),
        )
        .filter(
            F.col("field_value").isNotNull()
            & (F.col("approx_lines") >= F.col("rows") * min_support * 0.75)
        )
        .drop("rows")
    )
