"""SentencePiece encoding and decoding, with encoding done per distinct word instead of per text.

SentencePiece replaces each space with a boundary marker. If no piece in a model has a marker after
another character, no piece can span two words, so a text's ids are the concatenation of its words'
ids. Spark counts the words in the corpus and segments each repeated word once to build a lookup table.
Tasks look up their words in the broadcast table and reassemble the ids by position, so texts are never
shuffled. The table size is bounded. A missing word is segmented once per chunk that contains it.
"""

import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.arrays import to_binary_array, to_byte_buffer, sizes_to_offsets
from tillroll.llm.portions import (
    ROW_BYTES,
    Columns,
    map_chunks,
    map_texts,
    valid_utf8_text,
)
from tillroll.sources.scratch import Scratch

WORD_BOUNDARY_MARKER = "▁"
# Limits for the broadcast lookup table: number of words, and bytes per word.
TABLE_WORDS = 500_000
TABLE_WORD_BYTES = 64
_CHUNK_BYTES = 3 << 20
# Appending this protobuf field to a model disables its normaliser: empty character map,
# no dummy prefix, and no whitespace collapsing.
_NO_NORMALISATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


class PieceModel:
    """A SentencePiece model, loaded from a file on the driver and serialised with the tasks."""

    def __init__(self, path: str):
        model_bytes = Path(path).read_bytes()
        self._whole = SentencePieceProcessor(model_proto=model_bytes)
        self._for_words = SentencePieceProcessor(
            model_proto=model_bytes + _NO_NORMALISATION
        )
        self.start_id, self.end_id = self._whole.bos_id(), self._whole.eos_id()
        pieces = self._whole.id_to_piece(list(range(self._whole.get_piece_size())))
        if cross_word_pieces := [
            piece
            for piece in pieces
            if re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
        ]:
            raise ValueError(
                f"Words can't be segmented alone, since pieces such as {cross_word_pieces[0]!r} span two."
            )

    def marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all normalised words with their leading markers, and each text's offset into them."""
        normalised = pa.array(
            [self._whole.normalize(text.as_py()) for text in texts], pa.large_string()
        )
        data, offsets = to_byte_buffer(normalised)
        first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
        marker_offsets = np.flatnonzero(data == first_byte)
        marker_offsets = marker_offsets[
            (data[marker_offsets + 1] == second_byte)
            & (data[marker_offsets + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_offsets] = True
        is_boundary[marker_offsets + len(WORD_BOUNDARY_MARKER.encode())] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).cast(pa.binary()), np.searchsorted(
            boundaries, offsets
        )

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each marker-prefixed word."""
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        return pa.array(
            self._for_words.encode(texts, num_threads=1) if texts else [],
            pa.list_(pa.int32()),
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids to text. A null list decodes to null."""
        return [
            (
                self._whole.decode(row.values.drop_null().to_numpy().tolist())
                if row.is_valid
                else None
            )
            for row in ids
        ]


def encode(
    docs: DataFrame, model: PieceModel, add_start: bool = False, add_end: bool = True
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching SentencePiece's own output without sampling.

    A null or empty text gets only the requested start and end ids. Duplicate rows and rows with a null
    `doc_id` are encoded as usual. Other columns are ignored.
    """
    encoder = _build_encoder(docs, model, add_start, add_end)
    return map_texts(
        docs, lambda texts: [encoder(texts)], "ids ARRAY<INT>", _CHUNK_BYTES
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` to `text`, keeping `doc_id`. Null elements are skipped; a null list gives null."""
    return map_chunks(
        encoded.select(F.col("doc_id").cast("long"), "ids"),
        lambda chunk: [chunk["doc_id"], model.decode(chunk["ids"])],
        "doc_id BIGINT, text STRING",
        weigh=lambda batch: batch["ids"].value_lengths().fill_null(0).to_numpy()
        + ROW_BYTES,
    )


def encode_and_decode(
    docs: DataFrame, model: PieceModel, add_start: bool = False, add_end: bool = True
) -> DataFrame:
    """Encode like `encode` and add the `decoded` text in the same pass, to show what a model will see."""
    encoder = _build_encoder(docs, model, add_start, add_end)

    def round_trip(texts: pa.Array) -> Columns:
        ids = encoder(texts)
        return [ids, model.decode(ids)]

    return map_texts(docs, round_trip, "ids ARRAY<INT>, decoded STRING", _CHUNK_BYTES)


def build_word_lookup(docs: DataFrame, model: PieceModel) -> pa.Table:
    """Map each repeated `word` in the corpus to its `ids`, keeping the most frequent if not all fit."""
    partial_counts = map_chunks(
        docs.select(valid_utf8_text()),
        lambda chunk: model.marked_words(chunk["text"])[0].value_counts().flatten(),
        "word BINARY, seen BIGINT",
        _CHUNK_BYTES,
    )
    word_counts = (
        partial_counts.filter(F.length("word") <= TABLE_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"))
    )
    with Scratch(docs.sparkSession) as scratch:
        # Bucket the counts on a log scale to find the top words from a small histogram, avoiding a global sort.
        repeated_words = scratch.table(
            word_counts.filter("seen > 1").selectExpr(
                "word", "int(16 * log2(seen)) AS grade"
            )
        )
        remaining_capacity, cutoff_bucket = TABLE_WORDS, 0
        for bucket, num_words in sorted(
            repeated_words.groupBy("grade").count().collect(), reverse=True
        ):
            if (remaining_capacity := remaining_capacity - num_words) < 0:
                cutoff_bucket = bucket
                break
        return map_chunks(
            repeated_words.filter(F.col("grade") > cutoff_bucket).select(
                F.col("word").alias("text")
            ),
            lambda chunk: [chunk["text"], model.segment(chunk["text"])],
            "word BINARY, ids ARRAY<INT>",
        ).toArrow()


def _build_encoder(
    docs: DataFrame, model: PieceModel, add_start: bool, add_end: bool
) -> Callable[[pa.Array], pa.Array]:
    if add_start and model.start_id < 0 or add_end and model.end_id < 0:
        raise ValueError("The model lacks the start or end id that was asked for.")
    lookup = build_word_lookup(docs, model)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in lookup.columns]
    )

    def encode_texts(texts: pa.Array) -> pa.Array:
        lookup_words, lookup_ids = broadcast_lookup.value
        words, text_offsets = model.marked_words(texts)
        words = words.dictionary_encode()
        lookup_indices = pc.index_in(words.dictionary, lookup_words)
        is_missing = lookup_indices.is_null().to_numpy(zero_copy_only=False)
        matched_ids = lookup_ids.take(lookup_indices.drop_null()).cast(
            pa.list_(pa.int32())
        )
        distinct_word_ids = pa.concat_arrays(
            [matched_ids, model.segment(words.dictionary.filter(is_missing))]
        )
        positions = (
            np.where(
                is_missing,
                len(matched_ids) + np.cumsum(is_missing),
                np.cumsum(~is_missing),
            )
            - 1
        )
        ids_by_word = distinct_word_ids.take(positions[words.indices.to_numpy()])
        ids = ids_by_word.values.to_numpy()
        lengths = np.diff(ids_by_word.offsets.to_numpy()[text_offsets])
        if add_start:
            ids = np.insert(ids, sizes_to_offsets(lengths)[:-1], model.start_id)
            lengths = lengths + 1
        if add_end:
            ids = np.insert(ids, sizes_to_offsets(lengths)[1:], model.end_id)
            lengths = lengths + 1
        return pa.LargeListArray.from_arrays(sizes_to_offsets(lengths), ids)

    return encode_texts
