"""A multiple-instance quality classifier that treats each document as a bag of passages.

Labels exist only at the document level. The network in `attention` encodes each passage, learns
attention weights and scores the weighted mean of the encodings. This lets a low-quality section
determine the score of a long document, where mean pooling over the whole text would dilute it.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    count_distinct_pairs,
    hash_vocabulary,
    splitmix64,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    split_words,
)
from tillroll.llm.attention import ForwardPass, Weights, fit_weights
from tillroll.llm.documents import pack_documents, unpack_documents
from tillroll.llm.labelled import SampleBounds, sample_labelled_documents
from tillroll.llm.portions import Columns, apply_text_udf, map_chunks
from tillroll.sources.scratch import Scratch

MIN_QUALITY = 0.3
PASSAGE_WORDS = 64
# Classes for the byte histogram. All other bytes fall into one additional class.
_BYTE_CLASSES = [
    *string.ascii_lowercase,
    *string.punctuation,
    string.ascii_uppercase,
    string.digits,
]
_CLASS_OF_BYTE = np.array(
    [
        next(
            (n for n, members in enumerate(_BYTE_CLASSES, 1) if chr(byte) in members), 0
        )
        for byte in range(256)
    ]
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 128
# The uppercase, punctuation and three repetition ratios are each scaled to saturate at these values.
_SCALES = (0.25, 0.5, 1)
_SHAPE_FEATURES = 1 + 5 * len(_SCALES)
FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + _SHAPE_FEATURES


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    seed: int = 0,
) -> Weights:
    """Train the classifier on a sample of `docs` drawn by `sample_labelled_documents`.

    In `labels` (`doc_id`, `label`), 1 marks a high-quality document. If no document is labelled, the
    model scores everything 0.5.
    """

    def featurise(chunk: pa.RecordBatch) -> Columns:
        features, passage_counts = extract_passage_features(chunk["text"])
        return [
            chunk["doc_id"],
            chunk["label"],
            passage_counts,
            to_binary_array(
                features.ravel(), sizes_to_offsets(passage_counts) * FEATURES
            ),
        ]

    with Scratch(docs.sparkSession) as scratch:
        sample = sample_labelled_documents(docs, labels, bounds, scratch)
        bags = map_chunks(
            sample,
            featurise,
            "doc_id BIGINT, label DOUBLE, size BIGINT, features BINARY",
        )
        bags = bags.toArrow().sort_by("doc_id")
    features = (
        to_byte_buffer(bags["features"])[0].view(np.float16).reshape(-1, FEATURES)
    )
    return fit_weights(
        features, bags["size"].to_numpy(), bags["label"].to_numpy(), seed
    )


def score_quality(docs: DataFrame, model: Weights) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `n_passages` and highest-attention `key_passage`.

    The score uses every passage and depends only on the text. Null text or text without words counts as
    one empty passage. Duplicate rows and null ids are scored like any other row. No shuffle is needed.
    """
    return docs.select("doc_id", _quality_score_column(model)).select(
        "doc_id", "judgement.*"
    )


def drop_low_quality(
    docs: DataFrame, model: Weights, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows that `score_quality` scores at or above `min_score`, unchanged."""
    return unpack_documents(
        pack_documents(docs, _quality_score_column(model)).filter(
            F.col("judgement.score") >= min_score
        )
    )


def _quality_score_column(model: Weights) -> Column:
    def score_texts(texts: pa.Array) -> Columns:
        features, passage_counts = extract_passage_features(texts)
        result = ForwardPass(model, features.astype(float), passage_counts)
        starts = sizes_to_offsets(passage_counts)[:-1]
        return [
            result.scores,
            passage_counts,
            np.lexsort((-result.attention, parent_indices(passage_counts)))[starts]
            - starts,
        ]

    return apply_text_udf(
        score_texts, "score DOUBLE, n_passages BIGINT, key_passage BIGINT"
    ).alias("judgement")


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words. The features are the square
    roots of the normalised histograms of byte classes, word lengths and hashed words; the relative
    passage length; the ratios of repeated words, repeated bigrams and consecutive duplicate words; and
    the uppercase and punctuation ratios.
    """
    words, word_counts = split_words(texts)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    doc_idx = parent_indices(word_counts)
    n_passages = int(passage_counts.sum())
    passage_idx = (
        sizes_to_offsets(passage_counts)[doc_idx]
        + local_indices(word_counts) * passage_counts[doc_idx] // word_counts[doc_idx]
    )
    word_bytes, offsets = to_byte_buffer(words)
    word_lengths = np.diff(offsets)
    vocabulary, word_ids = hash_vocabulary(pc.ascii_lower(words))
    hashes = vocabulary[word_ids]
    n_words = np.bincount(passage_idx, minlength=n_passages)
    bigram_ends = np.flatnonzero(np.diff(passage_idx) == 0) + 1

    def normalised_histogram(
        rows: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            rows * n_bins + bins, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    def count_repeats(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        rows, _, occurrences = count_distinct_pairs(rows, values)
        return np.bincount(rows, occurrences - 1, n_passages)

    byte_ratios = normalised_histogram(
        np.repeat(passage_idx, word_lengths),
        _CLASS_OF_BYTE[word_bytes],
        len(_BYTE_CLASSES) + 1,
    )
    repeat_counts = [
        count_repeats(passage_idx, word_ids),
        count_repeats(
            passage_idx[bigram_ends],
            (splitmix64(hashes[bigram_ends - 1]) + hashes[bigram_ends]) >> 33,
        ),
        np.bincount(
            passage_idx[bigram_ends],
            word_ids[bigram_ends] == word_ids[bigram_ends - 1],
            n_passages,
        ),
    ]
    shape_ratios = [count / np.maximum(n_words, 1) for count in repeat_counts]
    for charset in (string.ascii_uppercase, string.punctuation):
        shape_ratios.append(
            byte_ratios[:, np.unique(_CLASS_OF_BYTE[list(charset.encode())])].sum(
                axis=1
            )
        )
    features = [
        np.sqrt(byte_ratios),
        np.sqrt(
            normalised_histogram(
                passage_idx, np.minimum(word_lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
            )
        ),
        np.sqrt(
            normalised_histogram(
                passage_idx, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
            )
        ),
        n_words / PASSAGE_WORDS,
        *(np.minimum(ratio / scale, 1) for ratio in shape_ratios for scale in _SCALES),
    ]
    return np.column_stack(features).astype(np.float16), passage_counts
