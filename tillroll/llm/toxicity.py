"""A toxicity classifier: a linear model on character n-grams, scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and bigrams", 2012. Each feature is an n-gram's normalised term
frequency times the log of how much more likely toxic documents are to contain it. Logistic regression
weights are then interpolated towards their mean magnitude, which corresponds to plain naive Bayes, so
an insult keeps its weight even if other features explain every training document that contains it.

N-grams stay within a word and include its boundaries; the whole word is also a feature. Punctuation and
adjacent words therefore can't mask an insult, and harmless words containing one can be distinguished.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    code_points,
    count_distinct_pairs,
    hash_vocabulary,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    sigmoid,
    split_words,
)
from tillroll.llm.labelled import SampleBounds, sample_labelled_documents
from tillroll.llm.portions import Columns, map_chunks, map_texts
from tillroll.sources.scratch import Scratch

NGRAM_LENGTHS = range(3, 8)
HASH_BITS = 31
MAX_FEATURES = 4096
# Critical value of the likelihood-ratio statistic at p = 0.001.
MIN_G_STATISTIC = 10.83
# Keep only features that indicate toxicity, so polite words can't offset insults.
MIN_RATIO = 1.0
# BM25 parameters: term frequency saturation (k1) and length normalisation (b).
SATURATION = 10.0
DILUTION = 0.75
L2_PENALTY = 0.1
NAIVE_BAYES_SHARE = 0.5
TRAINING_STEPS = 300
# The odd integer nearest to 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class ToxicityModel(NamedTuple):
    """The hashes of the selected `ngrams`, their log-count `ratios`, and the linear model's coefficients.

    `usual_words` is the mean word count of the training documents.
    """

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    usual_words: int


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
) -> ToxicityModel:
    """Train on a labelled sample of `docs`. In `labels` (`doc_id`, `label`), 1 marks a toxic document.

    If no n-gram separates the classes, all texts get the same score. With no labels, that score is 0.5.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = sample_labelled_documents(docs, labels, bounds, scratch)
        top_ngrams = _select_top_ngrams(sample).toArrow()
        ngrams = top_ngrams["ngram"].to_numpy()
        ratios = top_ngrams["ratio"].to_numpy()

        def featurize(chunk: pa.RecordBatch) -> Columns:
            words, lengths = _tokenize(chunk["text"])
            rows, *feature_arrays = _extract_features(words, lengths, ngrams)
            offsets = sizes_to_offsets(np.bincount(rows, minlength=len(chunk)))
            list_columns = (
                pa.LargeListArray.from_arrays(offsets, values)
                for values in feature_arrays
            )
            return [chunk["doc_id"], chunk["label"], lengths, *list_columns]

        schema = "doc_id BIGINT, label DOUBLE, n_words BIGINT, features ARRAY<INT>, counts ARRAY<INT>"
        examples = map_chunks(sample, featurize, schema).toArrow().sort_by("doc_id")
    feature_lists = examples["features"].combine_chunks()
    lengths = examples["n_words"].to_numpy()
    rows = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy()
    avg_doc_length = max(int(_mean(lengths)), 1)
    term_frequencies = _normalize_counts(
        pc.list_flatten(examples["counts"]).to_numpy(), lengths[rows] / avg_doc_length
    )
    coefficients, bias = _fit_logistic_regression(
        rows,
        features,
        term_frequencies * ratios[features],
        len(ngrams),
        examples["label"].to_numpy(),
    )
    weights = coefficients + NAIVE_BAYES_SHARE * (
        _mean(np.abs(coefficients)) - coefficients
    )
    return ToxicityModel(ngrams, ratios, weights, bias, avg_doc_length)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a toxicity `score` from 0 to 1 for its whole text.

    A long text is split evenly into passages no shorter than the average training document, and gets the
    maximum passage score. Length therefore neither dilutes an insult nor accumulates spurious matches.

    The score depends only on the text and is case-insensitive. A null or empty text scores like any text
    with no matching n-gram. Duplicate rows and null ids are scored as usual. No shuffle is needed.
    """
    scaled_weights = model.weights * model.ratios

    def score_texts(texts: pa.Array) -> Columns:
        words, text_lengths = _tokenize(texts)
        passage_counts = np.maximum(text_lengths // model.usual_words, 1)
        passage_lengths = (
            np.repeat(text_lengths, passage_counts) + local_indices(passage_counts)
        ) // np.repeat(passage_counts, passage_counts)
        rows, features, counts = _extract_features(words, passage_lengths, model.ngrams)
        contributions = scaled_weights[features] * _normalize_counts(
            counts, passage_lengths[rows] / model.usual_words
        )
        max_scores = np.maximum.reduceat(
            np.bincount(rows, contributions, len(passage_lengths)),
            sizes_to_offsets(passage_counts)[:-1],
        )
        return [sigmoid(model.bias + max_scores)]

    return map_texts(docs, score_texts, "score DOUBLE")


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat array of the lowercase alphanumeric words in all texts, and each text's word count."""
    words, lengths = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    return words.dictionary_encode(), lengths


def _hash_char_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hashes for whole words, then for each n-gram length over space-padded words."""

    def truncate(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - HASH_BITS)).astype(np.int32)

    yield np.arange(len(words), dtype=np.int32), truncate(hash_vocabulary(words)[0])
    characters, lengths = code_points(pc.binary_join_element_wise("", words, "", " "))
    characters = characters.astype(np.uint64)
    word_indices = parent_indices(lengths).astype(np.int32)
    hashes = characters * _HASH_MULTIPLIER
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] ^ characters[length - 1 :]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            is_within_word = word_indices[length - 1 :] == word_indices[: len(hashes)]
            yield word_indices[: len(hashes)][is_within_word], truncate(hashes)[
                is_within_word
            ]


def _count_ngrams_by_text(
    words: pa.DictionaryArray,
    lengths: np.ndarray,
    word_ngrams: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate the n-grams of distinct words into (text index, n-gram, number of words containing it) arrays."""
    ngram_word_indices, ngrams, _ = count_distinct_pairs(
        *map(np.concatenate, zip(*word_ngrams))
    )
    ngrams_per_word = np.bincount(ngram_word_indices, minlength=len(words.dictionary))
    word_indices = words.indices.to_numpy()
    has_ngrams = ngrams_per_word[word_indices] > 0
    text_indices, word_indices, word_counts = count_distinct_pairs(
        parent_indices(lengths)[has_ngrams], word_indices[has_ngrams]
    )
    text_word_indices = parent_indices(ngrams_per_word[word_indices])
    ngrams = ngrams[
        sizes_to_offsets(ngrams_per_word)[word_indices][text_word_indices]
        + local_indices(ngrams_per_word[word_indices])
    ]
    pairs, pair_indices = np.unique(
        text_indices[text_word_indices] << 32 | ngrams, return_inverse=True
    )
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.bincount(pair_indices, word_counts[text_word_indices]).astype(np.int64),
    )


def _extract_features(
    words: pa.DictionaryArray, lengths: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run `_count_ngrams_by_text` on only the given `ngrams`, identifying each by its feature index."""

    def lookup_features(
        word_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        feature_indices = pc.index_in(hashes, pa.array(ngrams))
        return (
            word_indices[feature_indices.is_valid().to_numpy(zero_copy_only=False)],
            feature_indices.drop_null().to_numpy(),
        )

    return _count_ngrams_by_text(
        words,
        lengths,
        (
            lookup_features(*word_ngrams)
            for word_ngrams in _hash_char_ngrams(words.dictionary)
        ),
    )


def _normalize_counts(counts: np.ndarray, relative_lengths: np.ndarray) -> np.ndarray:
    """Return BM25 term frequencies, where a single occurrence in an average-length text gives 1."""
    return (
        counts
        * (SATURATION + 1)
        / (counts + SATURATION * (1 - DILUTION + DILUTION * relative_lengths))
    )


def _mean(values: np.ndarray) -> float:
    return values.sum() / max(len(values), 1)


def _count_ngrams(portion: pa.RecordBatch) -> Columns:
    words, lengths = _tokenize(portion["text"])
    labels = portion["label"].to_numpy()
    partial_counts = []
    # Process one n-gram length at a time; all at once would use hundreds of times the chunk's memory.
    for word_ngrams in _hash_char_ngrams(words.dictionary):
        text_indices, hashes, _ = _count_ngrams_by_text(words, lengths, [word_ngrams])
        hashes, hash_indices = np.unique(hashes, return_inverse=True)
        partial_counts.append(
            (
                hashes,
                np.bincount(hash_indices, labels[text_indices]),
                np.bincount(hash_indices, 1 - labels[text_indices]),
            )
        )
    return [np.concatenate(column) for column in zip(*partial_counts)]


def _select_top_ngrams(sample: DataFrame) -> DataFrame:
    """Select the n-grams most significantly associated with toxicity by G-test, with their log-count `ratio`."""
    total_toxic, total_clean = (
        F.lit(total or 0.0)
        for total in sample.selectExpr("sum(label)", "sum(1 - label)").first()
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            F.zeroifnull(count * F.ln(F.try_divide(count, positives + negatives)))
            for count in (positives, negatives)
        )

    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    # Smooth with two pseudocounts split in proportion to class size, so rare n-grams favour neither class.
    smoothing = 2 / (total_toxic + total_clean + 1)
    ratio = F.ln(
        (F.try_divide(toxic, total_toxic) + smoothing)
        / (F.try_divide(clean, total_clean) + smoothing)
    )
    return (
        map_chunks(sample, _count_ngrams, "ngram INT, toxic DOUBLE, clean DOUBLE")
        .groupBy("ngram")
        .agg(
            ratio.alias("ratio"),
            (
                2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean))
            ).alias("evidence"),
        )
        .filter((F.col("evidence") >= MIN_G_STATISTIC) & (F.col("ratio") >= MIN_RATIO))
        .orderBy(F.desc("evidence"), "ngram")
        .limit(MAX_FEATURES)
    )


def _fit_logistic_regression(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    num_features: int,
    labels: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression on a sparse matrix by accelerated gradient descent, with the bias as an extra weight."""
    rows = np.append(rows, np.arange(len(labels)))
    values = np.append(values, np.ones(len(labels)))
    features = np.append(features, np.full(len(labels), num_features))
    penalties = np.append(np.full(num_features, L2_PENALTY), 0)
    # A diagonal upper bound on the Hessian gives each weight a step size that is always stable.
    row_sums = np.bincount(rows, np.abs(values), len(labels))
    step_sizes = 1 / (
        np.bincount(features, np.abs(values) * row_sums[rows], num_features + 1) / 4
        + L2_PENALTY
    )
    weights = lookahead = np.zeros(num_features + 1)
    for step in range(TRAINING_STEPS):
        errors = (
            sigmoid(np.bincount(rows, lookahead[features] * values, len(labels)))
            - labels
        )
        next_weights = lookahead - step_sizes * (
            np.bincount(features, errors[rows] * values, num_features + 1)
            + penalties * lookahead
        )
        weights, lookahead = next_weights, next_weights + step / (step + 3) * (
            next_weights - weights
        )
    return weights[:-1], float(weights[-1])
