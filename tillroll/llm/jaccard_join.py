"""An exact Jaccard self-join on word shingles, using signature trees.

A single tree over the whole corpus would have saturated signatures near its root. So Spark first
assigns the sets to candidate groups that cover every similar pair, and trees search each group:

1. Count shingles across the corpus, and prune documents with too many that occur nowhere else.
2. Collapse documents with the same set size and remaining shingles into one node, as they are
   equivalent. This covers exact duplicates and templated pages that differ in a serial number.
3. Apply prefix filtering: two similar sets share one of their rarest shingles (Bayardo, Ma and Srikant,
   "Scaling up all pairs similarity search", 2007). Nodes sharing such a shingle are grouped under their
   smallest node id, so a set is replicated to a few groups rather than once per shingle.
4. Tasks emit each node's link count and a spanning forest, never the pairs themselves.
   When link counts aren't needed, sets that are already connected aren't compared.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    count_distinct_pairs,
    splitmix64,
    sizes_to_offsets,
    parent_indices,
    local_indices,
)
from tillroll.llm.documents import document_key, pack_documents, unpack_documents
from tillroll.llm.portions import Columns, map_chunks
from tillroll.llm.signature_tree import (
    SignatureTrees,
    build_bitmaps,
    intersection_sizes,
)
from tillroll.llm.tiles import (
    find_components_in_groups,
    find_local_roots,
    build_tile_pairs,
    tile_fill_fraction,
)
from tillroll.llm.word_blocks import LARGE_ROW_PARQUET_OPTIONS, Block, WordBlocks
from tillroll.operators.components import find_connected_components
from tillroll.session import materialize
from tillroll.sources.scratch import Scratch

TILE_SETS = 1024
TILE_SHINGLES = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a
    shingle has one shingle; a null or blank text has none and is never linked. Returns one row per
    input row with its `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `n_links` (the number of other rows it is similar to). Duplicate rows link to each
    other. `component_id` is null only if all ids in the component are null. Other columns are ignored.
    """
    return _cluster_documents(docs, shingle_words, threshold, _find_all_edges).select(
        "identity.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row per cluster from `cluster_near_duplicates`, choosing the smallest id."""
    linked = _cluster_documents(
        docs, shingle_words, threshold, _find_spanning_edges
    ).filter("n_links > 0")
    keep_flags = materialize(
        linked.select("identity", F.expr("identity = first AS is_first")).distinct()
    )
    rows = (
        pack_documents(docs, document_key())
        .join(keep_flags, "identity", "left")
        .filter("is_first IS NOT FALSE")
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return unpack_documents(
        rows.withColumn("repeat", row_number).filter("is_first IS NULL OR repeat = 1")
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    find_edges: Callable[..., DataFrame],
) -> DataFrame:
    """Return each row's `identity`, `n_shingles`, `n_links`, and its component's smallest identity as `first`."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must lie above 0 and up to 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    with Scratch(docs.sparkSession) as scratch:
        shingle_sets = _build_shingle_sets(docs, shingle_words, min_similarity, scratch)
        candidates = shingle_sets.filter("digest IS NOT NULL")
        distinct_sets = candidates.groupBy("digest").agg(
            F.count("*").alias("copies"),
            F.min("identity").alias("first"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "n_shared", "shared", "rarest")
            ),
        )
        nodes = scratch.table(
            distinct_sets.withColumn("node", F.monotonically_increasing_id()),
            **LARGE_ROW_PARQUET_OPTIONS,
        )
        links = find_edges(
            *_build_candidate_groups(nodes, scratch), min_similarity, scratch
        )
        components = scratch.table(
            _summarize_components(nodes, links, min_similarity, scratch)
        )
        clustered = candidates.select("digest", "identity", "n_shingles").join(
            components, "digest", "left"
        )
        pruned = shingle_sets.filter("digest IS NULL").select("identity", "n_shingles")
        return materialize(
            clustered.unionByName(pruned, allowMissingColumns=True).selectExpr(
                "identity",
                "n_shingles",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(first, identity) AS first",
            )
        )


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, least: Fraction, scratch: Scratch
) -> DataFrame:
    """Build each document's shingle set. Match candidates get a `digest` of their shared shingles and set size."""
    blocks = WordBlocks(docs, document_key(), scratch)
    shingle_counts = blocks.count(lambda block: _hash_shingles(block, shingle_words)[0])
    shingle_sets = blocks.map(
        [shingle_counts],
        lambda block, counts: _summarize_shingle_sets(
            block, counts[0][:, 0], shingle_words, least
        ),
        f"identity {blocks.tag_type}, n_shingles BIGINT, n_shared BIGINT, shared BINARY, rarest ARRAY<BIGINT>",
    )
    digest = F.when(
        F.col("n_shared") > 0, F.concat_ws(":", F.sha2("shared", 256), "n_shingles")
    )
    return scratch.table(
        shingle_sets.withColumn("digest", digest), **LARGE_ROW_PARQUET_OPTIONS
    )


def _hash_shingles(block: Block, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of every shingle in a block."""
    doc_indices = parent_indices(block.lengths)
    positions = local_indices(block.lengths)
    remaining_words = block.lengths[doc_indices] - positions
    hashes = block.words
    for offset in range(1, shingle_words):
        hashes = np.where(
            remaining_words > offset,
            splitmix64(hashes) + np.roll(block.words, -offset),
            hashes,
        )
    is_shingle = (remaining_words >= shingle_words) | (positions == 0)
    return hashes[is_shingle], doc_indices[is_shingle]


def _summarize_shingle_sets(
    block: Block, corpus_counts: np.ndarray, shingle_words: int, least: Fraction
) -> Columns:
    n_docs = len(block.lengths)
    hashes, doc_indices = _hash_shingles(block, shingle_words)
    hashes, shingles = np.unique(hashes, return_inverse=True)
    doc_indices, shingles, counts_in_doc = count_distinct_pairs(doc_indices, shingles)
    sizes = np.bincount(doc_indices, minlength=n_docs)
    min_overlap = -(-sizes * least.numerator // least.denominator)
    is_shared = corpus_counts[shingles] > counts_in_doc
    is_shared &= (np.bincount(doc_indices[is_shared], minlength=n_docs) >= min_overlap)[
        doc_indices
    ]
    doc_indices = doc_indices[is_shared]
    shingles = shingles[is_shared]
    n_shared = np.bincount(doc_indices, minlength=n_docs)
    sorted_hashes = hashes[shingles[np.lexsort((corpus_counts[shingles], doc_indices))]]
    n_rarest = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    rarest = sorted_hashes[local_indices(n_shared) < n_rarest[doc_indices]].view(
        np.int64
    )
    shingle_columns = to_binary_array(
        sorted_hashes, sizes_to_offsets(n_shared)
    ), pa.LargeListArray.from_arrays(sizes_to_offsets(n_rarest), rarest)
    return [block.tags, sizes, n_shared, *shingle_columns]


def _build_candidate_groups(
    nodes: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the members and contents of candidate groups that together cover every similar pair of nodes."""
    postings = nodes.select("node", "n_shared", F.explode("rarest").alias("shingle"))
    shingle_groups = postings.groupBy("shingle").agg(
        F.min("node").alias("group"), F.count("*").alias("holders")
    )
    memberships = (
        postings.join(scratch.table(shingle_groups.filter("holders > 1")), "shingle")
        .groupBy(
            "node",
            tile_fill_fraction(F.col("n_shared"), TILE_SHINGLES, TILE_SETS).alias(
                "share"
            ),
        )
        .agg(F.collect_set("group").alias("groups"))
    )
    memberships = scratch.table(memberships)
    members = memberships.select("node", "share", F.explode("groups").alias("group"))
    contents = nodes.join(memberships, "node").select(
        "node", "copies", "n_shingles", "n_shared", "shared", "groups"
    )
    return members, contents


def _find_all_edges(
    members: DataFrame, contents: DataFrame, least: Fraction, scratch: Scratch
) -> DataFrame:
    """Return each linked `node`, its `root`, and its number of `links` to documents in other nodes."""
    edges = scratch.table(
        _compare_tile_pairs(build_tile_pairs(members, contents, scratch), least)
    )
    link_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    return link_counts.join(find_connected_components(edges), "node")


def _find_spanning_edges(
    members: DataFrame, contents: DataFrame, least: Fraction, scratch: Scratch
) -> DataFrame:
    """Return the same nodes and roots as `_find_all_edges`, with `links` set to 1 instead of counted."""
    roots = find_components_in_groups(
        members,
        contents,
        lambda tile_pairs: _compare_tile_pairs(tile_pairs, least),
        scratch,
    )
    return roots.withColumn("links", F.lit(1))


def _compare_tile_pairs(tile_pairs: DataFrame, least: Fraction) -> DataFrame:
    """For each tile pair, return every linked node `a`, its local root `b` and its local `links` count."""

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(
            batch["group"].to_pylist(), batch["same"].to_pylist(), batch["members"]
        )
        results = [
            _compare_tiles(group, is_same_tile, members.values, least)
            for group, is_same_tile, members in rows
        ]
        return [np.concatenate(column) for column in zip(*results)]

    schema = "a BIGINT, b BIGINT, links BIGINT"
    return map_chunks(
        tile_pairs,
        compare_batch,
        schema,
        weigh=lambda batch: batch["members"].value_lengths().to_numpy(),
    )


def _compare_tiles(
    group: int, is_same_tile: bool, members: pa.StructArray, least: Fraction
) -> Columns:
    nodes, copies, sizes, n_shared, is_left = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "copies", "n_shingles", "n_shared", "is_left")
    )
    sides = [
        np.flatnonzero(side)
        for side in ([is_left] if is_same_tile else [is_left, ~is_left])
    ]
    pairs = [np.empty((2, 0), np.int64)]
    if all(map(len, sides)):
        trees = SignatureTrees(
            build_bitmaps(
                to_byte_buffer(members.field("shared"))[0].view(np.uint64), n_shared
            ),
            sizes,
            least,
        )
        tree_roots = [trees.build(side) for side in sides]
        # A pair that appears in several groups is counted only in the one with the smallest id.
        groups = members.field("groups").flatten().to_numpy()
        node_indices = members.field("groups").value_parent_indices()
        earlier_groups = build_bitmaps(
            groups[groups < group],
            np.bincount(node_indices.to_numpy()[groups < group], minlength=len(nodes)),
        )
        for left, right, is_similar in trees.similar(tree_roots[0], tree_roots[-1]):
            rows, columns = np.nonzero(
                is_similar
                & (intersection_sizes(earlier_groups[left], earlier_groups[right]) == 0)
            )
            pairs.append(np.stack([left[rows], right[columns]]))
    left, right = np.concatenate(pairs, axis=1)
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = nodes[find_local_roots(len(nodes), left, right)]
    return [
        column[link_counts > 0]
        for column in (nodes, roots, link_counts.astype(np.int64))
    ]


def _summarize_components(
    nodes: DataFrame, links: DataFrame, least: Fraction, scratch: Scratch
) -> DataFrame:
    """Return `digest`, `n_links` and the component's `first` identity for each node whose documents have links."""
    copies_are_similar = f"n_shared * {least.denominator} >= (2 * n_shingles - n_shared) * {least.numerator}"
    linked = scratch.table(
        nodes.join(links, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(root, node) AS root",
            f"coalesce(links, 0) + IF({copies_are_similar}, copies - 1, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = scratch.table(
        linked.groupBy("root").agg(F.min("first").alias("first"))
    )
    return linked.drop("first").join(representatives, "root").drop("root")
