"""Tests for finding connected components in a large group without comparing every pair of tiles."""

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import brute_force_components
from tillroll.llm.tiles import find_components_in_groups
from tillroll.sources.scratch import Scratch


def test_only_nodes_outside_largest_component_are_compared_with_every_tile(spark):
    # Values at most 1 apart share an edge: a large clique, a chain attached to it, a pair and an isolated node.
    values = [0] * 400 + [1, 2, 3, 4, 10, 11, 20]
    nodes = spark.createDataFrame(list(enumerate(values)), "node BIGINT, value INT")
    comparison_counts = []

    def compare_tiles(tiles):
        comparison_counts.append(tiles.count())
        pairs = tiles.withColumn("one", F.explode("members")).withColumn(
            "other", F.explode("members")
        )
        edge_condition = "one.node < other.node AND abs(one.value - other.value) <= 1"
        pairs = pairs.filter("same OR one.is_left != other.is_left")
        return pairs.filter(edge_condition).selectExpr(
            "one.node AS a", "other.node AS b"
        )

    with Scratch(spark) as scratch:
        roots = find_components_in_groups(
            nodes.selectExpr("0 AS group", "node", "0.125D AS share"),
            nodes,
            compare_tiles,
            scratch,
        )
        components = brute_force_components(
            range(len(values)), lambda a, b: abs(values[a] - values[b]) <= 1
        )
        assert_rows_equal(
            roots,
            [
                (node, min(members))
                for node, members in components.items()
                if len(members) > 1
            ],
        )
    assert sum(comparison_counts) < 4 * len(values) * 0.125
