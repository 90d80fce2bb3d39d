"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with the smallest node in its component as `root`.

    Each node has a parent pointer to a smaller node in its component. Every iteration hooks together
    the parents of each edge's endpoints and shortcuts each pointer to its grandparent (Liu and Tarjan,
    "Simple concurrent labeling algorithms for connected components", 2019). Shortcutting halves the
    length of all pointer chains, so even a long path converges in few iterations.
    """
    node, root = F.col("node"), F.col("root")
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("root")
    )
    parents = materialize(endpoints.groupBy(node).agg(F.min(root).alias("root")))
    while True:
        hooks = (
            edges.join(parents.select(node.alias("a"), root.alias("root_a")), "a")
            .join(parents.select(node.alias("b"), root.alias("root_b")), "b")
            .filter(F.col("root_a") != F.col("root_b"))
            .select(
                F.greatest("root_a", "root_b").alias("node"),
                F.least("root_a", "root_b").alias("to"),
            )
        )
        shortcuts = parents.join(
            parents.select(node.alias("root"), root.alias("to")), "root"
        )
        updates = materialize(
            shortcuts.unionByName(hooks, allowMissingColumns=True)
            .groupBy(node)
            .agg(F.min("to").alias("to"), F.min(root).alias("root"))
        )
        if updates.filter(F.col("to") != root).isEmpty():
            return parents
        parents = updates.select(node, F.col("to").alias("root"))
