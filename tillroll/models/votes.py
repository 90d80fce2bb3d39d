"""Exact top-k scores (sums of vote weights) per customer, without aggregating every vote.

A popular product has both many buyers and many neighbours, so its votes grow quadratically with the data.
Following the threshold algorithm of Cao and Wang ("Efficient top-K query calculation in distributed
networks", 2004), votes are read in descending order of weight, in three passes:

1. Compute a lower bound on the top-k scores from the first tier of every purchased product's rules.
2. Read tiers until the remaining ones combined cannot raise an unseen product to that bound.
3. Look up the remaining votes for the candidates that can still reach the bound.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import get_top_n_per_key
from tillroll.sources.scratch import Scratch

# Number of rules in a product's first tier. Each further tier doubles the total read.
FIRST_TIER_SIZE = 16
# Skew threshold: customers with more products skip pruning and are aggregated across many tasks instead of one.
WIDE_RANGE = 10_000
_RULES_PER_PACK = 1024


def compute_top_k_votes(
    purchased: DataFrame,
    rules: DataFrame,
    top_k: int,
    scratch: Scratch,
    first_tier: int = FIRST_TIER_SIZE,
    wide_range: int = WIDE_RANGE,
) -> DataFrame:
    """Return votes that sum to the exact scores of each customer's `top_k` unpurchased products.

    `purchased` has one row per `customer_id` and product (`place`), with the customer's product count in
    `owned`. `rules` holds the non-negative integer `weight` from a source product (`voter`) to a target `place`.

    The result has the columns `customer_id`, `place` and `weight`. Scores tied with the top k are also
    exact; others may be underestimated. `first_tier` and `wide_range` only tune performance.
    """
    rank = (
        F.row_number().over(
            Window.partitionBy("voter").orderBy(F.desc("weight"), "place")
        )
        - 1
    )
    tier = F.expr(f"IF(rank < {first_tier:d}, 0, length(bin(rank DIV {first_tier:d})))")
    rules = scratch.table(rules.withColumn("rank", rank).withColumn("tier", tier))
    rule_chunks = scratch.table(
        rules.groupBy("voter", "tier", F.expr(f"rank DIV {_RULES_PER_PACK}"))
        .agg(
            F.collect_list(F.struct("place", "weight")).alias("pack"),
            F.max("weight").alias("peak"),
        )
        .select("voter", "tier", "peak", "pack.place", "pack.weight")
    )
    max_weights = rule_chunks.groupBy("voter", "tier").agg(F.max("peak").alias("peak"))
    max_weights = scratch.table(
        max_weights.groupBy("voter").agg(
            F.sort_array(F.collect_list("peak"), asc=False).alias("peaks")
        )
    )
    is_skewed = F.col("owned") > wide_range
    skewed, regular = (
        purchased.filter(cond).selectExpr("customer_id", "place AS voter")
        for cond in (is_skewed, ~is_skewed)
    )
    voters = regular.join(max_weights, "voter")

    initial_scores = _sum_votes(
        voters.withColumns({"depth": F.lit(1), "unread": F.lit(0)}),
        rule_chunks,
        regular,
    )
    lower_bounds = get_top_n_per_key(
        initial_scores, ["customer_id"], [F.desc("weight")], top_k
    ).filter(F.col("rank_no") == top_k)
    depths = scratch.table(
        _compute_tier_depths(
            voters, lower_bounds.selectExpr("customer_id", "weight AS floor")
        )
    )
    voters = scratch.table(voters.join(depths, "customer_id"))

    score_window = Window.partitionBy("customer_id").orderBy(F.desc("weight"))
    lower_bound = F.nth_value("weight", top_k).over(
        score_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_scores = _sum_votes(voters, rule_chunks, regular).withColumn(
        "floor", lower_bound
    )
    candidates = scratch.table(
        partial_scores.filter("weight + open >= zeroifnull(floor)")
    )

    remaining_votes = (
        candidates.filter("open > 0")
        .select("customer_id", "place")
        .join(voters.filter("size(peaks) > depth"), "customer_id")
        .join(rules, ["voter", "place"])
        .filter("tier >= depth")
    )
    cols = ["customer_id", "place", "weight"]
    return (
        candidates.select(cols)
        .union(remaining_votes.select(cols))
        .union(skewed.join(rules, "voter").select(cols))
    )


def _compute_tier_depths(voters: DataFrame, lower_bounds: DataFrame) -> DataFrame:
    """Compute each customer's number of tiers to read (`depth`) and the maximum score the rest can add (`unread`)."""
    tiers = voters.select("customer_id", F.posexplode("peaks").alias("tier", "peak"))
    is_needed = F.col("ceiling") >= F.zeroifnull("floor")
    return (
        tiers.repartition("customer_id")
        .groupBy("customer_id", "tier")
        .agg(F.sum("peak").alias("ceiling"))
        .join(lower_bounds, "customer_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count_if(is_needed).alias("depth"),
            F.zeroifnull(F.max(F.when(~is_needed, F.col("ceiling")))).alias("unread"),
        )
    )


def _sum_votes(
    voters: DataFrame, rule_chunks: DataFrame, purchased: DataFrame
) -> DataFrame:
    """Sum `weight` over the first `depth` tiers for each customer and unpurchased product.

    `open` is the portion of `unread` that the product could still gain. Votes are shuffled as arrays
    and only exploded in the task that aggregates them.
    """
    required_tiers = voters.selectExpr(
        "customer_id",
        "voter",
        "unread",
        "zeroifnull(get(peaks, depth)) AS next_peak",
        "explode(sequence(0, least(depth, size(peaks)) - 1)) AS tier",
    )
    votes = required_tiers.join(rule_chunks, ["voter", "tier"]).select(
        "customer_id", "unread", "next_peak", "place", "weight"
    )
    exclusions = purchased.selectExpr(
        "customer_id", "array(voter) AS place", "array(bigint(NULL)) AS weight"
    )
    return (
        votes.unionByName(exclusions, allowMissingColumns=True)
        .repartition("customer_id")
        .select(
            "customer_id",
            "unread",
            "next_peak",
            F.inline(F.arrays_zip("place", "weight")),
        )
        .groupBy("customer_id", "place")
        .agg(
            F.sum("weight").alias("weight"),
            (F.max("unread") - F.sum("next_peak")).alias("open"),
            F.every(F.isnotnull("weight")).alias("is_free"),
        )
        .filter("is_free")
        .drop("is_free")
    )
