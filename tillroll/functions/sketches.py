"""Approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets give a standard error of 0.8% in at most 16 KB; small sets take far less.
HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_LG_CONFIG_K
    )


def estimate_distinct_count(column: str) -> Column:
    """Return an aggregate expression for the approximate number of distinct non-null values."""
    return F.hll_sketch_estimate(distinct_sketch(column))
