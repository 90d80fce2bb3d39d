"""Corpus-wide n-gram counts, joined back to every occurrence of each n-gram.

A join with one row per word would shuffle many times the corpus size and skew on common n-grams.
Instead, documents are grouped into blocks of about a million hashed words. Each block emits one partial
count per distinct n-gram, which avoids hot keys. Partial counts are packed and summed by hash range,
and the totals are returned to each block in the order it emitted them, so the keys can be omitted.

Words and n-grams are identified by 64-bit hashes; colliding values are counted as one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    from_varints,
    hash_vocabulary,
    sizes_to_offsets,
    split_words,
    to_varints,
)
from tillroll.llm.portions import Columns, map_chunks, table_builder, valid_utf8_text
from tillroll.session import SHUFFLE_SETTING
from tillroll.sources.scratch import Scratch

BLOCK_BYTES = 6 << 20
WORDS_PER_RANGE = 1_000_000
# Multi-megabyte rows need small row groups, since a scan holds a whole row group in memory.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Block:
    """A batch of documents: their caller-supplied `tags`, their `lengths` in words, and all hashed `words`."""

    tags: pa.Array
    lengths: np.ndarray
    words: np.ndarray


Splitter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def lower_case_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary hashes, each word's index into them, and each text's word count.

    This `Splitter` splits on ASCII whitespace and lowercases only A to Z.
    """
    words, lengths = split_words(pc.ascii_lower(texts))
    return *hash_vocabulary(words), lengths


class WordBlocks:
    """The words of `docs`, tokenized by `split` and stored as blocks.

    `tag` identifies each document downstream. A document's words are counted under its `part`,
    and are not counted if that is outside `range(parts)`.
    """

    def __init__(
        self,
        docs: DataFrame,
        tag: Column,
        scratch: Scratch,
        part: Column | int = 0,
        parts: int = 1,
        split: Splitter = lower_case_words,
    ):
        self._scratch, self._parts = scratch, parts
        tagged_docs = docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.lit(part).alias("part"),
            tag.alias("tag"),
            valid_utf8_text(),
        )
        self.tag_type = tagged_docs.schema["tag"].dataType.simpleString()
        schema = f"""block BIGINT, part INT, n_words BIGINT, tags ARRAY<{self.tag_type}>, lengths ARRAY<BIGINT>,
            vocabulary BINARY, words BINARY"""
        blocks = map_chunks(
            tagged_docs, lambda chunk: _pack_blocks(chunk, split), schema, BLOCK_BYTES
        )
        self._blocks = scratch.table(blocks, **LARGE_ROW_PARQUET_OPTIONS)
        part_sizes = (
            self._blocks.groupBy("part")
            .agg(F.sum("n_words"), F.sum(F.size("lengths")))
            .collect()
        )
        self.words_per_part = {part: num_words for part, num_words, _ in part_sizes}
        self.documents_per_part = {part: num_docs for part, _, num_docs in part_sizes}

    def count(self, extract_ngrams: Callable[[Block], np.ndarray]) -> DataFrame:
        """Compute corpus-wide counts of the hashes `extract_ngrams` returns for each block, for use in `map`."""
        num_partitions = int(self._scratch.spark.conf.get(SHUFFLE_SETTING))
        num_ranges = max(
            num_partitions, sum(self.words_per_part.values()) // WORDS_PER_RANGE
        )
        parts = self._parts
        partial_counts = map_chunks(
            self._blocks,
            lambda block_row: _count_block_ngrams(
                block_row, extract_ngrams, num_ranges
            ),
            "block BIGINT, part INT, hash_range BIGINT, hashes BINARY, counts BINARY",
            limit=1,
            weigh=lambda batch: np.ones(len(batch), int),
        )
        schema = "block BIGINT, hash_range BIGINT, n_distinct BIGINT, counts BINARY"
        to_table = table_builder(schema)
        totals = partial_counts.groupBy("hash_range").applyInArrow(
            lambda group: to_table(_merge_partial_counts(group, parts)), schema
        )
        return self._scratch.table(totals, **LARGE_ROW_PARQUET_OPTIONS)

    def map(
        self,
        ngram_counts: Sequence[DataFrame],
        compute: Callable[[Block, list[np.ndarray]], Columns],
        schema: str,
        only_part: int | None = None,
    ) -> DataFrame:
        """Apply `compute` to each block, passing one count matrix per `count` result, and return its rows.

        Each matrix has one row per distinct n-gram in the block, in ascending hash order, and one column per part.
        """
        blocks = self._blocks
        parts = self._parts
        kinds = range(len(ngram_counts))
        totals = reduce(
            DataFrame.union,
            (ngram_counts[kind].withColumn("kind", F.lit(kind)) for kind in kinds),
        )
        if only_part is not None:
            blocks = blocks.filter(F.col("part") == only_part)
            totals = totals.join(
                self._scratch.table(blocks.select("block")), "block", "left_semi"
            )
        to_table = table_builder(schema)

        def process_block(block_row: pa.Table, block_totals: pa.Table) -> pa.Table:
            block_totals = block_totals.sort_by("hash_range")
            packed_counts = (
                to_byte_buffer(block_totals.filter(pc.field("kind") == kind)["counts"])[
                    0
                ]
                for kind in kinds
            )
            return to_table(
                compute(
                    _unpack_block(block_row),
                    [from_varints(data).reshape(-1, parts) for data in packed_counts],
                )
            )

        return (
            blocks.groupBy("block")
            .cogroup(totals.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def count_distinct_ngrams(ngram_counts: DataFrame) -> int:
    """Return the number of distinct n-grams across all parts in a `WordBlocks.count` result."""
    range_counts = ngram_counts.select("hash_range", "n_distinct").distinct()
    return range_counts.agg(F.sum("n_distinct")).first()[0] or 0


def _pack_blocks(chunk: pa.RecordBatch, split: Splitter) -> Columns:
    parts = chunk["part"].unique()
    blocks = [chunk.filter(pc.equal(chunk["part"], part)) for part in parts]
    vocabularies, word_indices, lengths = zip(*(split(docs["text"]) for docs in blocks))
    offsets = sizes_to_offsets([len(docs) for docs in blocks])
    return [
        [docs["row"][0].as_py() for docs in blocks],
        parts,
        [len(indices) for indices in word_indices],
        pa.LargeListArray.from_arrays(
            offsets, pa.concat_arrays([docs["tag"] for docs in blocks])
        ),
        pa.LargeListArray.from_arrays(offsets, np.concatenate(lengths)),
        [hashes.tobytes() for hashes in vocabularies],
        [to_varints(indices)[0].tobytes() for indices in word_indices],
    ]


def _unpack_block(block_row: pa.Table | pa.RecordBatch) -> Block:
    vocabulary = to_byte_buffer(block_row["vocabulary"])[0].view(np.uint64)
    words = vocabulary[from_varints(to_byte_buffer(block_row["words"])[0])]
    return Block(
        block_row["tags"][0].values, block_row["lengths"][0].values.to_numpy(), words
    )


def _count_block_ngrams(
    block_row: pa.RecordBatch,
    extract_ngrams: Callable[[Block], np.ndarray],
    num_ranges: int,
) -> Columns:
    hashes, counts = np.unique(
        extract_ngrams(_unpack_block(block_row)), return_counts=True
    )
    hash_ranges = ((hashes >> 32) * num_ranges >> 32).astype(np.int64)
    boundaries = np.flatnonzero(np.diff(hash_ranges, prepend=-1, append=num_ranges))
    data, offsets = to_varints(counts)
    block_columns = (
        pa.repeat(block_row[name][0], len(boundaries) - 1) for name in ("block", "part")
    )
    return [
        *block_columns,
        hash_ranges[boundaries[:-1]],
        to_binary_array(hashes, boundaries),
        to_binary_array(data, offsets[boundaries]),
    ]


def _merge_partial_counts(partial_counts: pa.Table, parts: int) -> Columns:
    data, offsets = to_byte_buffer(partial_counts["hashes"])
    hashes, hash_indices = np.unique(data.view(np.uint64), return_inverse=True)
    boundaries = offsets // hashes.itemsize
    counts = from_varints(to_byte_buffer(partial_counts["counts"])[0])
    part_ids = np.repeat(partial_counts["part"].to_numpy(), np.diff(boundaries))
    totals = np.stack(
        [
            np.bincount(hash_indices, counts * (part_ids == part))
            for part in range(parts)
        ],
        axis=1,
    )
    data, offsets = to_varints(
        totals.astype(np.int64).take(hash_indices, axis=0).ravel()
    )
    n_distinct = np.full(len(partial_counts), np.count_nonzero(totals @ np.ones(parts)))
    return [
        partial_counts["block"],
        partial_counts["hash_range"],
        n_distinct,
        to_binary_array(data, offsets[boundaries * parts]),
    ]
