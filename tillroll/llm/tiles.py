"""Pairwise comparison within candidate groups, with task size bounded regardless of group size.

`members` has a `group`, a `node` and the `share` of a tile that the node fills; `contents` holds the
data to compare for each `node`. Groups are hash-partitioned into tiles, and nearly all fit in one. Each
tile pair is one row, whose `members` lists the nodes of both tiles with all their columns. If `same` is
true, all pairs of nodes should be compared; otherwise only pairs that differ in `is_left`.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import find_connected_components
from tillroll.sources.scratch import Scratch

MIN_TILE_MEMBERS = 4


def tile_fill_fraction(
    size: Column, max_tile_size: int, max_tile_members: int
) -> Column:
    """Return the fraction of a tile that a member of this `size` fills, given the size and member limits."""
    return F.least(
        F.greatest(size / max_tile_size, F.lit(1 / max_tile_members)),
        F.lit(1 / MIN_TILE_MEMBERS),
    )


def build_tile_pairs(
    members: DataFrame, contents: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build all tile pairs within each group, covering every pair of members exactly once."""
    return _pair_tiles(
        _assign_tiles(members, scratch), contents, "sequence(0, tiles - 1)"
    )


def find_components_in_groups(
    members: DataFrame,
    contents: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Return the connected components of the edges that `compare` would find across all tile pairs.

    The first pass compares each tile only with itself and its two neighbours in a ring, which connects
    nearly all of a large near-duplicate cluster. Connected members need no further comparison, so the
    second pass compares only the members outside a group's largest component against all its tiles.
    """
    tiled = _assign_tiles(members, scratch)
    ring_tiles_sql = (
        "array_distinct(array(pmod(tile - 1, tiles), tile, pmod(tile + 1, tiles)))"
    )
    edges = scratch.table(compare(_pair_tiles(tiled, contents, ring_tiles_sql)))
    roots = find_connected_components(edges)
    pending = tiled.filter("tiles > 3")
    if pending.isEmpty():
        return roots
    with_roots = scratch.table(
        pending.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_sizes = with_roots.groupBy("group", "root").agg(
        F.sum("share").alias("share")
    )
    largest_components = component_sizes.groupBy("group").agg(
        F.expr("max_by(root, share) AS largest"),
        F.expr("ceil(sum(share) - max(share)) AS outer_tiles"),
    )
    # Move members outside the largest component to separate tiles with negative ids.
    retiled = (
        with_roots.join(
            scratch.table(largest_components.filter("outer_tiles > 0")), "group"
        )
        .withColumn(
            "tile",
            F.expr("IF(root = largest, tile, -1 - pmod(xxhash64(node), outer_tiles))"),
        )
        .drop("root", "largest")
    )
    other_tiles_sql = "sequence(-outer_tiles, IF(tile < 0, tiles, 0) - 1)"
    return find_connected_components(
        edges.union(
            scratch.table(compare(_pair_tiles(retiled, contents, other_tiles_sql)))
        )
    )


def _assign_tiles(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each member's `tile` and the number of `tiles` in its group."""
    members = scratch.table(members)
    tile_counts = members.groupBy("group").agg(F.ceil(F.sum("share")).alias("tiles"))
    with_tile_counts = members.join(
        scratch.table(tile_counts.filter("tiles > 1")), "group", "left"
    ).fillna(1, "tiles")
    return with_tile_counts.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))


def _pair_tiles(
    tiled: DataFrame, contents: DataFrame, other_tiles_sql: str
) -> DataFrame:
    """Pair each member's tile with every tile in the SQL array expression `other_tiles_sql`."""
    exploded = tiled.join(contents, "node").withColumn(
        "other", F.expr(f"explode({other_tiles_sql})")
    )
    member_columns = exploded.drop(
        "group", "share", "tile", "tiles", "outer_tiles", "other"
    ).columns
    return (
        exploded.groupBy(
            "group",
            F.least("tile", "other").alias("low"),
            F.greatest("tile", "other").alias("high"),
        )
        .agg(
            F.collect_list(
                F.struct(F.expr("tile <= other AS is_left"), *member_columns)
            ).alias("members")
        )
        .select("group", F.expr("low = high AS same"), "members")
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given the edges between `left` and `right`.

    This lets a task emit one edge from each node to its root, with the same connectivity as all its pairs.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
