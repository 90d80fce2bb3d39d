"""Remove exact and near-duplicate lines across a corpus, based on edit distance.

Similar lines are found with a segment-partition join (Li, Deng, Wang and Feng, "Pass-Join", 2011).
Each line is split into `max_edits + 1` segments, so at least one segment is unaffected by the edits.
Segments are indexed with their segment number and line length, and each line probes the index with
the few substrings that could match a segment of a line of equal or shorter length.
Nearly all probes have no match, so they stay packed in blocks and only matches are expanded to rows.

Lines from the same template share a segment without being similar, which creates hot keys that would
need all-pairs comparison. Those lines are split again into much finer segments and indexed by only
the rarest ones. The join remains exact for any choice of `max_edits + 1` segments.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    code_points,
    splitmix64,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    slice_by_weight,
)
from tillroll.llm.documents import document_key, pack_documents, unpack_documents
from tillroll.llm.edit_distance import MAX_EDITS, within_distance
from tillroll.llm.portions import Columns, map_chunks, valid_utf8_text
from tillroll.llm.tiles import (
    find_components_in_groups,
    find_local_roots,
    tile_fill_fraction,
)
from tillroll.llm.word_blocks import Block, WordBlocks
from tillroll.operators.keys import get_top_n_per_key
from tillroll.session import materialize
from tillroll.sources.scratch import Scratch

CROWDED_LINES = 4096
FINE_SEGMENTS = 24
TILE_LINES = 512
TILE_CHARACTERS = 1 << 20
PAIRS_AT_ONCE = 50_000
# Base of the polynomial substring hash. Any large odd number works, as it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_MEMBER_SCHEMA = "group BIGINT, node BIGINT, length INT"


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, chars_per_edit: int = 10
) -> DataFrame:
    """Keep only the first line of each cluster of similar lines, ordered by `doc_id` and line number.

    Text is split on line feeds. Two lines are similar if their edit distance is at most `max_edits`,
    with at most one edit per `chars_per_edit` characters of the shorter line, so that `yes` does not
    match `yet`. Clustering is transitive. Blank lines are always kept.

    Returns every input row with all its columns, plus the deduplicated `text`, the original line count
    `n_lines` and the zero-based indices `removed_lines`; existing columns with those names are replaced.
    Null or empty text has no lines and is left unchanged. Null ids sort last. Rows with the same id and
    text are treated as one document and all get the same result.
    """
    if not 0 <= max_edits <= min(MAX_EDITS, chars_per_edit - 1):
        raise ValueError(
            f"max_edits must lie between 0 and {MAX_EDITS}, and below chars_per_edit."
        )
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.table(_distinct_lines(docs))
        clusters = _cluster_lines(lines, max_edits, chars_per_edit, scratch)
        lines_to_keep = materialize(_select_lines_to_keep(lines, clusters, scratch))

    lines = F.col("lines")
    non_blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_is_non_blank(line), i))
    )
    packed_docs = (
        pack_documents(docs, document_key())
        .join(lines_to_keep, "identity", "left")
        .withColumn(
            "lines",
            F.when(F.col("row.text") != "", F.split("row.text", "\n")).otherwise(
                F.array()
            ),
        )
        .withColumn(
            "removed", F.array_except(non_blank_indices, F.coalesce("kept", F.array()))
        )
    )
    remaining_indices = F.array_except(F.transform(lines, lambda _, i: i), "removed")
    deduped_text = F.array_join(
        F.transform(remaining_indices, lambda i: lines[i]), "\n"
    )
    text = F.when(F.size("removed") > 0, deduped_text).otherwise(F.col("row.text"))
    return unpack_documents(
        packed_docs,
        text=text,
        n_lines=F.size(lines).cast("long"),
        removed_lines=F.col("removed"),
    )


class Partition(NamedTuple):
    """A Pass-Join partition scheme: the number of evenly sized `segments` and the `positions` to probe.

    Each position holds the length difference to the indexed line, the segment index and the segment's shift.
    """

    segments: int
    positions: np.ndarray
    chars_per_edit: int

    @classmethod
    def of(cls, segments: int, max_edits: int, chars_per_edit: int) -> "Partition":
        """Build a scheme with every probe position reachable by edits before and after a segment.

        With exactly `max_edits + 1` segments, some unedited segment has no more edits than segments on
        either side of it, so fewer positions need to be probed.
        """
        positions = [
            (length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(segments)
            for shift in range(-max_edits, max_edits + 1)
            if abs(shift) + abs(length_diff - shift) <= max_edits
            if segments > max_edits + 1
            or (
                abs(shift) <= segment
                and abs(length_diff - shift) <= max_edits - segment
            )
        ]
        return cls(segments, np.array(positions), chars_per_edit)

    def probes(self, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each probe's line index, length difference, segment index and shift, given the line lengths."""
        length_diffs = self.positions[:, 0]
        line_idx, position_idx = np.nonzero(
            lengths[:, None] - length_diffs
            >= np.maximum(length_diffs, 1) * self.chars_per_edit
        )
        return line_idx, *self.positions[position_idx].T

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each line's probe keys, including those of its own segments. Implements `Splitter`."""
        characters, lengths = code_points(texts)
        line_idx, length_diffs, segment_idx, shifts = self.probes(lengths)
        indexed_lengths = lengths[line_idx] - length_diffs
        offsets = sizes_to_offsets(lengths)[line_idx] + shifts
        bounds = (
            np.clip(offsets + n * indexed_lengths // self.segments, 0, len(characters))
            for n in (segment_idx, segment_idx + 1)
        )
        segment_tags = (indexed_lengths << 16 | self.segments << 8 | segment_idx).view(
            np.uint64
        )
        keys = splitmix64(
            splitmix64(_substring_hashes(characters, *bounds)) + segment_tags
        )
        return keys, np.arange(len(keys)), np.bincount(line_idx, minlength=len(lengths))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        document_key(),
        F.posexplode(F.split(valid_utf8_text(), "\n")).alias("number", "line"),
    )
    first_occurrences = (
        lines.filter(_is_non_blank(F.col("line")))
        .groupBy("line")
        .agg(F.expr("min(struct(identity, number)) first"))
    )
    return first_occurrences.withColumns(
        {"node": F.monotonically_increasing_id(), "length": F.length("line")}
    )


def _select_lines_to_keep(
    lines: DataFrame, clusters: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return, per `identity`, the indices of the lines that are the first occurrence in their cluster."""
    clustered_lines = scratch.table(
        lines.join(clusters, "node").select("root", "first")
    )
    canonical_lines = scratch.table(
        clustered_lines.groupBy("root").agg(F.min("first").alias("winner"))
    )
    duplicate_lines = clustered_lines.join(canonical_lines, "root").filter(
        "first != winner"
    )
    return (
        lines.select("first.*")
        .unionByName(
            duplicate_lines.selectExpr("first.identity", "first.number AS lost"),
            allowMissingColumns=True,
        )
        .groupBy("identity")
        .agg(
            F.array_except(F.collect_list("number"), F.collect_list("lost")).alias(
                "kept"
            )
        )
    )


def _substring_hashes(
    characters: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    size = len(characters)
    powers = np.full(size + 1, _HASH_BASE, np.uint64)
    np.cumprod(powers, out=powers)
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(
        np.multiply(powers[1:], characters, out=prefix_sums[1:]), out=prefix_sums[1:]
    )
    return (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[size - starts]
        * pow(_HASH_BASE, -size, 2**64)
    )


def _matching_probes(
    block: Block, corpus_counts: np.ndarray, partition: Partition
) -> Columns:
    nodes, lengths = (column.to_numpy() for column in block.tags.flatten())
    line_idx, length_diffs, _, shifts = partition.probes(lengths)
    key_counts = corpus_counts[np.unique(block.words, return_inverse=True)[1]]
    columns = (
        block.words.view(np.int64),
        nodes[line_idx],
        lengths[line_idx],
        (length_diffs == 0) & (shifts == 0),
        key_counts,
    )
    return [column[key_counts > 1] for column in columns]


def _generate_probes(texts: DataFrame, partition: Partition) -> DataFrame:
    def compute_probes(chunk: pa.RecordBatch) -> Columns:
        keys, _, counts = partition.keys(chunk["text"])
        return [
            keys.view(np.int64),
            *(np.repeat(chunk[name].to_numpy(), counts) for name in ("node", "length")),
        ]

    return map_chunks(texts, compute_probes, _MEMBER_SCHEMA)


def _group_by_fine_segments(
    texts: DataFrame, max_edits: int, chars_per_edit: int, scratch: Scratch
) -> DataFrame:
    """Build candidate groups by joining probes against an index of each line's rarest fine segments."""
    segments = scratch.table(
        _generate_probes(texts, Partition.of(FINE_SEGMENTS, 0, chars_per_edit))
    )
    segments_with_counts = segments.join(
        scratch.table(segments.groupBy("group").count()), "group"
    )
    index = scratch.table(
        get_top_n_per_key(
            segments_with_counts, ["node"], ["count", "group"], max_edits + 1
        ).select("group", "node")
    )
    probes = _generate_probes(
        texts, Partition.of(FINE_SEGMENTS, max_edits, chars_per_edit)
    )
    matches = scratch.table(
        probes.join(scratch.table(index.select("group").distinct()), "group")
    )
    shared_keys = scratch.table(
        matches.groupBy("group").count().filter("count > 1").select("group")
    )
    members = matches.join(shared_keys, "group").join(
        index.withColumn("is_indexed", F.lit(True)), index.columns, "left"
    )
    return members.fillna(False, "is_indexed")


def _cluster_lines(
    lines: DataFrame, max_edits: int, chars_per_edit: int, scratch: Scratch
) -> DataFrame:
    """Map the `node` of each distinct line that has a near-duplicate to the `root` of its cluster."""
    texts = lines.select("node", "length", F.col("line").alias("text"))
    partition = Partition.of(max_edits + 1, max_edits, chars_per_edit)
    blocks = WordBlocks(
        texts, F.struct("node", "length"), scratch, split=partition.keys
    )
    matches = blocks.map(
        [blocks.count(lambda block: block.words)],
        lambda block, counts: _matching_probes(block, counts[0][:, 0], partition),
        f"{_MEMBER_SCHEMA}, is_indexed BOOLEAN, met BIGINT",
    )
    matches = scratch.table(matches)
    members = matches.filter(f"met <= {CROWDED_LINES}").drop("met")
    hot_key_lines = matches.filter(f"met > {CROWDED_LINES}")
    members = members.join(
        members.filter("is_indexed").select("group"), "group", "left_semi"
    )
    if not hot_key_lines.isEmpty():
        hot_key_lines = scratch.table(
            texts.join(hot_key_lines.select("node"), "node", "left_semi")
        )
        members = members.unionByName(
            _group_by_fine_segments(hot_key_lines, max_edits, chars_per_edit, scratch)
        )
    fill_fraction = tile_fill_fraction(F.col("length"), TILE_CHARACTERS, TILE_LINES)

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        return map_chunks(
            tiles,
            lambda chunk: _verify_candidates(chunk, max_edits, chars_per_edit),
            "a BIGINT, b BIGINT",
            weigh=_line_bytes,
        )

    return find_components_in_groups(
        members.withColumn("share", fill_fraction),
        lines.select("node", "line"),
        compare_tiles,
        scratch,
    )


def _line_bytes(rows: pa.RecordBatch) -> np.ndarray:
    sizes = pc.binary_length(rows["members"].flatten().field("line")).to_numpy()
    return np.bincount(rows["members"].value_parent_indices().to_numpy(), sizes)


def _verify_candidates(
    chunk: pa.RecordBatch, max_edits: int, chars_per_edit: int
) -> Columns:
    members = chunk["members"].flatten()
    sizes = chunk["members"].value_lengths().to_numpy()
    nodes, is_indexed, is_left = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "is_indexed", "is_left")
    )
    is_self_join = np.repeat(chunk["same"].to_numpy(zero_copy_only=False), sizes)
    characters, lengths = code_points(members.field("line"))
    nodes, node_idx = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(nodes))
    pair_counts = np.repeat(sizes, sizes) - local_indices(sizes) - 1
    for member_slice in slice_by_weight(pair_counts, PAIRS_AT_ONCE):
        left = member_slice.start + parent_indices(pair_counts[member_slice])
        right = left + 1 + local_indices(pair_counts[member_slice])
        is_candidate = (is_indexed[left] | is_indexed[right]) & (
            is_self_join[left] | (is_left[left] != is_left[right])
        )
        is_candidate &= roots[node_idx[left]] != roots[node_idx[right]]
        left = left[is_candidate]
        right = right[is_candidate]
        allowed_edits = np.minimum(
            np.minimum(lengths[left], lengths[right]) // chars_per_edit, max_edits
        )
        is_similar = within_distance(characters, lengths, left, right, allowed_edits)
        roots = find_local_roots(
            len(nodes),
            roots[node_idx[left[is_similar]]],
            roots[node_idx[right[is_similar]]],
        )[roots]
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
