"""Market basket analysis. A basket is the set of stock codes on one invoice.

All counts are exact, and every basket is included regardless of its size.
"""

import math
from fractions import Fraction
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import safe_divide
from tillroll.operators.components import find_connected_components
from tillroll.session import SHUFFLE_SETTING, materialize, ensure_parallelism

# Baskets with more products are probed for candidate pairs rather than expanded into all pairs.
LARGE_BASKET_THRESHOLD = 1000
# Approximate number of products per block in the basket self-join. Each pair of blocks is a separate unit of work.
BLOCK_PRODUCTS = 200


class Baskets:
    """The baskets of a set of transactions, prepared for co-occurrence counting.

    `products` assigns each stock code an `item` ID that increases with its basket count (`baskets`).
    """

    def __init__(
        self, transactions: DataFrame, large_basket: int = LARGE_BASKET_THRESHOLD
    ):
        self.large_basket = large_basket
        self._contents = materialize(
            transactions.select("invoice_no", "stock_code").distinct()
        )
        self.products = materialize(
            self._contents.groupBy("stock_code")
            .agg(F.count("*").alias("baskets"))
            .orderBy("baskets", "stock_code")
            .withColumn("item", F.monotonically_increasing_id())
        )

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self._contents.select("invoice_no").distinct().count()

    def members(self, products: DataFrame) -> DataFrame:
        """Return one row per `invoice_no` and `item` for the given `products`, with the item's basket count."""
        basket_items = ensure_parallelism(self._contents, "invoice_no")
        return basket_items.join(products, "stock_code").select(
            "invoice_no", "item", "baskets"
        )

    def shared(
        self, min_baskets: int, min_jaccard: Fraction = Fraction(0)
    ) -> DataFrame:
        """Return item pairs (`rare`, `common`) with their co-occurrence count (`shared`).

        Pairs must occur in at least `min_baskets` baskets and have a Jaccard similarity of at least `min_jaccard`.

        A pair that requires n baskets must also co-occur outside the n - 1 largest baskets of its rarer item
        (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Where those baskets are large,
        they are skipped during candidate generation and only probed for pairs found elsewhere. The cost
        of an invoice that lists the entire catalogue is therefore linear in its number of lines.
        """
        numerator, denominator = min_jaccard.as_integer_ratio()

        def get_min_overlap(count_sum_sql: str) -> Column:
            overlap_sql = f"({numerator} * ({count_sum_sql}) + {numerator + denominator - 1}) DIV {numerator + denominator}"
            return F.expr(f"greatest({min_baskets}, {overlap_sql})")

        members = materialize(
            self.members(self.products.filter(F.col("baskets") >= min_baskets))
        )
        sizes = members.groupBy("invoice_no").agg(F.count("*").alias("size"))
        sizes = materialize(
            sizes.filter(F.col("size") > min(BLOCK_PRODUCTS, self.large_basket))
        )
        large_basket_items = members.join(
            sizes.filter(F.col("size") > self.large_basket), "invoice_no"
        )
        rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("size"), "invoice_no")
        )
        deferred = large_basket_items.withColumn("rank", rank).filter(
            F.col("rank") < get_min_overlap("2 * baskets")
        )
        deferred = materialize(deferred.selectExpr("invoice_no", "item AS rare"))
        # Before probing, prune pairs that cannot reach the threshold even if every deferred basket matches.
        candidates = materialize(
            _meetings(
                members,
                deferred,
                sizes,
                F.expr(f"{denominator} * rare_baskets >= {numerator} * common_baskets"),
            )
            .withColumn("needed", get_min_overlap("rare_baskets + common_baskets"))
            .join(deferred.groupBy("rare").count(), "rare", "left")
            .filter("shared + zeroifnull(count) >= needed")
            .select("rare", "common", "needed", "shared")
        )
        common_items = large_basket_items.selectExpr("invoice_no", "item AS common")
        deferred_matches = candidates.join(deferred, "rare").join(
            common_items, common_items.columns, "left_semi"
        )
        return (
            candidates.union(
                deferred_matches.selectExpr("rare", "common", "needed", "1")
            )
            .groupBy("rare", "common", "needed")
            .agg(F.sum("shared").alias("shared"))
            .filter("shared >= needed")
            .drop("needed")
        )

    def pairs(self, min_baskets: int, min_jaccard: Fraction = Fraction(0)) -> DataFrame:
        """Return the `shared` pairs as stock codes (`code_a` < `code_b`), with individual and joint basket counts."""
        pairs = self.shared(min_baskets, min_jaccard)
        for side in ("rare", "common"):
            product_struct = F.struct("stock_code", "baskets").alias(f"{side}_product")
            pairs = pairs.join(
                self.products.select(F.col("item").alias(side), product_struct), side
            )
        product_a, product_b = (
            func("rare_product", "common_product") for func in (F.least, F.greatest)
        )
        return pairs.select(
            product_a["stock_code"].alias("code_a"),
            product_b["stock_code"].alias("code_b"),
            F.col("shared").alias("pair_baskets"),
            product_a["baskets"].alias("baskets_a"),
            product_b["baskets"].alias("baskets_b"),
        )


def _meetings(
    members: DataFrame, deferred: DataFrame, sizes: DataFrame, may_pair: Column
) -> DataFrame:
    """Count each item's co-occurrences with more frequent items, excluding its `deferred` baskets.

    The baskets listed in `sizes` are split into blocks, so that no single task generates all pairs of a basket.
    """
    block_counts = sizes.join(
        deferred.groupBy("invoice_no").count(), "invoice_no", "left"
    ).selectExpr(
        "invoice_no",
        f"ceil((size - zeroifnull(count)) / {BLOCK_PRODUCTS}) AS rare_blocks",
        f"ceil(size / {BLOCK_PRODUCTS}) AS common_blocks",
    )
    join_keys = ["invoice_no", "rare_block", "common_block"]
    # Set the partition count explicitly: AQE coalesces by size and would merge small partitions that yield many pairs.
    num_partitions = int(members.sparkSession.conf.get(SHUFFLE_SETTING))

    def select_side(side: str) -> DataFrame:
        return members.selectExpr(
            "invoice_no", f"item AS {side}", f"baskets AS {side}_baskets"
        )

    def partition_by_block(items: DataFrame, side: str, other_side: str) -> DataFrame:
        own_block = (
            f"pmod(xxhash64({side}), greatest({side}_blocks, 1)) AS {side}_block"
        )
        other_blocks = f"explode(sequence(0, greatest({other_side}_blocks, 1) - 1)) AS {other_side}_block"
        replicated = items.join(block_counts, "invoice_no", "left").selectExpr(
            *items.columns, own_block, other_blocks
        )
        return replicated.repartition(num_partitions, *join_keys)

    rare_items = select_side("rare").join(deferred, deferred.columns, "left_anti")
    return (
        partition_by_block(rare_items, "rare", "common")
        .join(
            partition_by_block(select_side("common"), "common", "rare").hint("merge"),
            join_keys,
        )
        .filter((F.col("rare") < F.col("common")) & may_pair)
        .groupBy("rare", "common", "rare_baskets", "common_baskets")
        .agg(F.count("*").alias("shared"))
    )


def product_pairs(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with lift and confidence in both directions."""
    pair_count = F.col("pair_baskets").cast("double")
    return baskets.pairs(min_baskets).withColumns(
        {
            "confidence_ab": safe_divide(pair_count, "baskets_a"),
            "confidence_ba": safe_divide(pair_count, "baskets_b"),
            "lift": safe_divide(
                pair_count * baskets.count,
                F.col("baskets_a").cast("double") * F.col("baskets_b"),
            ),
        }
    )


def find_frequent_itemsets(
    baskets: Baskets,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(2, 1000),
    max_size: int = 5,
) -> DataFrame:
    """Return the itemsets of two to `max_size` products that meet both `min_baskets` and `min_support`.

    Itemsets are extended one product at a time, and only by a product that forms a frequent pair with
    each of their items. MLlib's FP-growth has no maximum itemset size, so a few large, similar orders
    would make it generate exponentially many itemsets.
    """
    min_count = max(min_baskets, math.ceil(baskets.count * min_support))
    pairs = materialize(baskets.shared(min_count))
    # The arrays collected below contain only frequent products, so their length is bounded by the mean
    # basket size divided by `min_support`, regardless of data volume or the size of any one basket.
    neighbours = pairs.groupBy(F.col("rare").alias("item")).agg(
        F.collect_list("common").alias("partners")
    )
    paired_items = pairs.select(F.explode(F.array("rare", "common")).alias("item"))
    prefixes = (
        baskets.members(baskets.products.join(paired_items, "item", "left_semi"))
        .groupBy("invoice_no")
        .agg(F.collect_list("item").alias("options"))
        .filter(F.size("options") > 2)
        .select(F.array().cast("array<long>").alias("items"), "options")
    )

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        exploded = itemsets.withColumn("item", F.explode("options"))
        return exploded.withColumn("items", F.array_append("items", F.col("item")))

    def prune_extensions(itemsets: DataFrame) -> DataFrame:
        extensions = F.array_intersect("options", "partners").alias("options")
        return (
            itemsets.join(neighbours, "item")
            .select("items", extensions)
            .filter(F.size("options") > 0)
        )

    levels = [pairs.select(F.array("rare", "common").alias("items"), "shared")]
    candidates = extend_itemsets(prune_extensions(extend_itemsets(prefixes)))
    while len(levels) + 1 < max_size and not levels[-1].isEmpty():
        candidates = extend_itemsets(
            materialize(
                prune_extensions(candidates.join(levels[-1], "items", "left_semi"))
            )
        )
        counts = candidates.groupBy("items").agg(F.count("*").alias("shared"))
        levels.append(materialize(counts.filter(F.col("shared") >= min_count)))

    return (
        reduce(DataFrame.unionByName, levels)
        .withColumn("item", F.explode("items"))
        .join(baskets.products, "item")
        .groupBy("items", "shared")
        .agg(F.sort_array(F.collect_list("stock_code")).alias("stock_codes"))
        .select(
            "stock_codes",
            F.size("items").alias("set_size"),
            F.col("shared").alias("basket_count"),
            safe_divide("shared", F.lit(baskets.count)).alias("support"),
        )
    )


def find_product_families(
    baskets: Baskets, min_baskets: int = 3, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group all products into families, each identified by its smallest stock code.

    Two products are linked if they co-occur in at least `min_baskets` baskets and their Jaccard
    similarity is at least `min_jaccard`. A family is a connected component of the resulting graph.
    """
    edges = materialize(
        baskets.pairs(min_baskets, min_jaccard).selectExpr("code_a AS a", "code_b AS b")
    )
    components = find_connected_components(edges)
    sizes = materialize(components.groupBy("root").agg(F.count("*").alias("size")))
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    linked_products = (
        components.join(sizes, "root")
        .join(degrees, "node")
        .withColumnRenamed("node", "stock_code")
    )
    return baskets.products.join(linked_products, "stock_code", "left").select(
        "stock_code",
        F.coalesce("root", "stock_code").alias("family_code"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
        F.zeroifnull("count").alias("link_count"),
    )
