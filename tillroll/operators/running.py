"""Running totals, row numbers and exact percentiles that avoid sorting a whole group in one task.

Each group is split into ordered blocks. A small window over the block totals computes each block's
starting offset, and the blocks are then scanned independently.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

# Width of each block's value range. At cent precision, a block has at most 100,000 distinct values.
VALUE_BLOCK_SIZE = 1000


def with_running_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    block_id: Column,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace `sum_cols` and `max_cols` with their running sum and running maximum per key.

    Adds `<name>_overall` with each sum's total per key. `block_id` must be non-decreasing along `order_by`.
    """
    agg_exprs = {name: F.sum(name) for name in sum_cols} | {
        name: F.max(name) for name in max_cols
    }
    df = df.withColumns({"_block": block_id, "_is_row": F.lit(True)})
    block_window = Window.partitionBy(*key_cols).orderBy("_block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        df.groupBy(*key_cols, "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {"_is_row": F.lit(False)}
            | {
                f"{name}_overall": agg_exprs[name].over(full_window)
                for name in sum_cols
            }
            | {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        )
    )
    running_window = (
        Window.partitionBy(*key_cols, "_block")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
            | {
                f"{name}_overall": F.first(f"{name}_overall").over(running_window)
                for name in sum_cols
            }
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_global_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add global running `sums`, using balanced range partitions as blocks. `order_by` must be unique."""
    # Range boundaries are sampled, so materialize the partitions to keep them stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    return with_running_aggregates(
        partitioned.withColumns(sums), [], F.col("_range"), order_by, list(sums)
    ).drop("_range")


def compute_rank_ranges(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rank range of each distinct value of an integer or monetary column, per key.

    Ranks are 0-based and run from `first_place` to `last_place`; `size` is the key's row count.
    """
    value_counts = df.groupBy(*key_cols, value_col).agg(
        F.expr("count(*) AS copies"), F.expr("count(*) AS seen")
    )
    block_id = F.expr(f"floor(double({value_col}) / {VALUE_BLOCK_SIZE})")
    return with_running_aggregates(
        value_counts, key_cols, block_id, [value_col], ["seen"]
    ).selectExpr(
        *key_cols,
        value_col,
        "seen - copies AS first_place",
        "seen - 1 AS last_place",
        "seen_overall AS size",
    )


def build_value_at_rank_sql(value_col: str, rank_sql: str) -> str:
    """Build a SQL aggregate that selects the value at a given rank from `compute_rank_ranges` output."""
    return f"max(CASE WHEN {rank_sql} BETWEEN first_place AND last_place THEN {value_col} END)"


def compute_exact_percentiles(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the named percentiles of a monetary column per key, using linear interpolation."""

    def build_percentile_expr(quantile: Fraction) -> Column:
        numerator = f"(size - 1) * {quantile.numerator}"
        denominator = quantile.denominator
        lower = build_value_at_rank_sql(value_col, f"{numerator} DIV {denominator}")
        upper = build_value_at_rank_sql(
            value_col, f"({numerator} + {denominator - 1}) DIV {denominator}"
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * int(max({numerator} % {denominator})) / {denominator}"
        )

    agg_exprs = (
        build_percentile_expr(quantile).alias(name)
        for name, quantile in quantiles.items()
    )
    return (
        compute_rank_ranges(df, key_cols, value_col).groupBy(*key_cols).agg(*agg_exprs)
    )
