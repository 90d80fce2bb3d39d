"""Key-based deduplication, ranking and join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Null is treated as a regular key value."""
    return get_top_n_per_key(df, key_cols, order_by, 1).drop("rank_no")


def get_top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, sorted by `order_by`, with a 1-based `rank_no`.

    Spark applies the limit in each input task before the shuffle, so even a heavily skewed key
    shuffles at most `limit` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def build_null_safe_condition(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality join condition on `key_cols`."""
    return [left[name].eqNullSafe(right[name]) for name in key_cols]


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing`. Keys are assumed to be non-null."""
    return df.join(existing.select(*key_cols).distinct(), list(key_cols), "left_anti")
