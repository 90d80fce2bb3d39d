"""Product recommendations per customer, based on an item-to-item co-occurrence model.

Each purchased product casts a vote for its neighbours, weighted by the confidence of the association
rule. Every product the customer has not purchased is a candidate; ties are broken by popularity.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.votes import compute_top_k_votes
from tillroll.operators.baskets import Baskets
from tillroll.operators.keys import get_top_n_per_key
from tillroll.operators.running import with_global_running_sums
from tillroll.operators.stored import filter_customer_purchases, get_latest_sale_date
from tillroll.session import (
    materialize,
    run_concurrently,
    ensure_parallelism,
    tasks_sized_for,
)
from tillroll.sources.scratch import Scratch
from tillroll.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

# Minimum support count: less frequent co-occurrences may be due to chance.
MIN_SHARED_BASKETS = 3
# Added to a product's basket count, so that a few chance co-occurrences yield low confidence.
SHRINKAGE = 50
# Weights have seven decimal places and are scaled to integers for summation.
_WEIGHT_SCALE = 10**7
# Each customer-product row fans out to a few dozen votes during scoring.
_PURCHASES_PER_TASK = 100_000


@dataclass(frozen=True)
class RecommendationMetrics:
    """Hit counts in the holdout period for the model and for the popularity baseline."""

    hits: int
    popularity_hits: int


def neighbour_weights(purchases: DataFrame) -> DataFrame:
    """Compute the item-to-item model: a vote `weight` for each (`stock_code`, `neighbour`) pair."""

    def build_rule(antecedent: str, consequent: str):
        confidence = F.col("pair_baskets") / (
            F.col(f"baskets_{antecedent}") + SHRINKAGE
        )
        return F.struct(
            F.col(f"code_{antecedent}").alias("stock_code"),
            F.col(f"code_{consequent}").alias("neighbour"),
            confidence.cast("decimal(8,7)").alias("weight"),
        )

    pairs = Baskets(purchases).pairs(MIN_SHARED_BASKETS)
    return pairs.select(F.inline(F.array(build_rule("a", "b"), build_rule("b", "a"))))


class Recommender:
    """Ranks the products in `purchases` for each customer, excluding those they already purchased."""

    def __init__(self, purchases: DataFrame, top_k: int = 10):
        self.count = top_k
        interactions = materialize(
            purchases.select("customer_id", "stock_code").distinct()
        )
        buyer_counts = interactions.groupBy("stock_code").count()
        popularity = with_global_running_sums(
            buyer_counts, [F.desc("count"), "stock_code"], {"place": F.lit(1)}
        )
        self._chart = materialize(popularity.select("stock_code", "place"))
        self._owned = materialize(
            ensure_parallelism(interactions, "customer_id").join(
                self._chart, "stock_code"
            )
        )
        self._range_sizes = materialize(
            interactions.groupBy("customer_id").agg(F.count("*").alias("owned"))
        )

    def by_popularity(self) -> DataFrame:
        """Recommend the products with the most distinct buyers."""
        return self._best(self._popular_candidates())

    def by_votes(self, weights: DataFrame) -> DataFrame:
        """Recommend the products with the highest summed `neighbour_weights`."""
        spark = weights.sparkSession
        rules = (
            weights.join(self._chart.withColumnRenamed("place", "voter"), "stock_code")
            .join(self._chart.withColumnRenamed("stock_code", "neighbour"), "neighbour")
            .select(
                "voter",
                "place",
                (F.col("weight") * _WEIGHT_SCALE).cast("long").alias("weight"),
            )
        )
        with Scratch(spark) as scratch:
            rules, purchased = scratch.table(rules), scratch.table(
                self._owned.join(self._range_sizes, "customer_id")
            )
            with tasks_sized_for(spark, purchased.count(), _PURCHASES_PER_TASK):
                votes = compute_top_k_votes(purchased, rules, self.count, scratch)
                recommendations = self._best(
                    self._popular_candidates().unionByName(votes)
                )
                return materialize(
                    recommendations.withColumn("score", F.col("score") / _WEIGHT_SCALE)
                )

    def _popular_candidates(self) -> DataFrame:
        """Generate candidates that include each customer's most popular unpurchased products.

        The popularity rank (`place`) of such a product is within `self.count` of the top or of a
        purchased product, and is at most the number of purchased products plus `self.count`.
        """
        rank = F.col("place")
        is_near_top = rank < F.col("owned") + self.count
        top_purchased = self._owned.join(self._range_sizes, "customer_id").filter(
            is_near_top
        )
        start_ranks = self._range_sizes.withColumn("place", F.lit(0)).unionByName(
            top_purchased, True
        )
        candidate_rank = F.explode(F.sequence(rank + 1, rank + self.count))
        return start_ranks.select(
            "customer_id", candidate_rank.alias("place"), F.lit(0).alias("weight")
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        purchased = self._owned.select(
            "customer_id", "place", F.lit(True).alias("is_owned")
        )
        scores = (
            candidates.unionByName(purchased, allowMissingColumns=True)
            .groupBy("customer_id", "place")
            .agg(F.sum("weight").alias("score"), F.count("is_owned").alias("owned"))
            .filter(F.col("owned") == 0)
        )
        # Candidate ranks beyond the number of products sort last and are dropped by the inner join.
        return (
            get_top_n_per_key(
                scores, ["customer_id"], [F.desc("score"), "place"], self.count
            )
            .join(self._chart, "place")
            .select(
                "customer_id", "rank_no", "stock_code", F.col("score").cast("double")
            )
        )


def backtest(
    transactions: DataFrame, target: SnapshotTable, holdout_days: int = 90
) -> RecommendationMetrics:
    """Train without the last `holdout_days`, write the recommendations, and count hits in the holdout period."""
    purchases = filter_customer_purchases(transactions)
    is_holdout = F.datediff(get_latest_sale_date(purchases), "sale_date") < holdout_days
    training = purchases.filter(~is_holdout)
    spark = transactions.sparkSession
    recommender, weights = run_concurrently(
        spark, lambda fit: fit(training), [Recommender, neighbour_weights]
    )
    target.replace(recommender.by_votes(weights))
    holdout = (
        purchases.filter(is_holdout).select("customer_id", "stock_code").distinct()
    )

    def count_hits(recommendations: DataFrame) -> int:
        return recommendations.join(holdout, holdout.columns, "left_semi").count()

    metrics = RecommendationMetrics(
        *run_concurrently(
            spark, count_hits, [target.read(), recommender.by_popularity()]
        )
    )
    log.info("Recommendations on the last %d days: %s", holdout_days, metrics)
    return metrics
