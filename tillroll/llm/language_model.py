"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order (Jelinek and Mercer, "Interpolated estimation of Markov source parameters from sparse
data", 1980). The weights are bucketed by the longest observed context and the log2 of its count.
They are learned by expectation-maximisation on one deleted fold of the training documents, with
estimates from the other nine. Scoring then uses the counts from all training documents.

Counts are never pruned or collected to the driver.
"""

import json
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import splitmix64, sizes_to_offsets
from tillroll.llm.portions import Columns
from tillroll.llm.word_blocks import Block, WordBlocks, count_distinct_ngrams
from tillroll.session import materialize
from tillroll.sources.scratch import Scratch

RETAINED, DELETED, SCORED_ONLY = range(3)
DELETED_INTERPOLATION_FOLDS = 10
# Sentinel hashes for the start and end tokens.
START, END = 1, 2
COUNT_BUCKETS = 64
# EM stops once an iteration improves the per-token log-likelihood by less than this.
MIN_GAIN = 2e-4


def score_documents(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Train on the documents that are not `held_out`, then score all documents.

    Tokens are words split on ASCII whitespace, with A to Z lowercased, plus one end token.
    Returns one row per input row, regardless of its id:

    - `doc_id` and `held_out`, where null means false;
    - `n_tokens`, of which `n_known` occur among the `train_tokens` training tokens;
    - `base_score`: the text's log10 probability under an add-one unigram baseline;
    - `score`: its log10 probability under the model, and the corresponding `perplexity`.

    A null or empty text is a single end token. Duplicate rows are counted each time they occur.
    Without training documents, every token is out of vocabulary and both scores are 0. Other columns
    are ignored.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    held_out = F.coalesce(held_out, F.lit(False))
    in_deleted_fold = F.xxhash64("doc_id") % DELETED_INTERPOLATION_FOLDS == 0
    split = (
        F.when(held_out, SCORED_ONLY).when(in_deleted_fold, DELETED).otherwise(RETAINED)
    )
    tag = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out")
    )
    with Scratch(docs.sparkSession) as scratch:
        blocks = WordBlocks(docs, tag, scratch, split, parts=2)
        # Count the longest n-grams first, while storage use is lowest, because they need the most space.
        ngram_counts = [
            blocks.count(lambda block, n=n: _hash_ngrams(block, n)[-1])
            for n in range(order, 0, -1)
        ][::-1]
        vocab_size = count_distinct_ngrams(ngram_counts[0])
        retained_tokens, deleted_tokens = (
            blocks.words_per_part.get(split, 0)
            + blocks.documents_per_part.get(split, 0)
            for split in (RETAINED, DELETED)
        )
        events = blocks.map(
            ngram_counts,
            lambda block, counts: _deleted_interpolation_events(
                block, counts, retained_tokens, vocab_size
            ),
            ", ".join(
                ["bucket INT", *(f"estimate_{n} FLOAT" for n in range(order + 1))]
            ),
            only_part=DELETED,
        )
        weights = learn_weights(scratch.table(events), order)
        scores = blocks.map(
            ngram_counts,
            lambda block, counts: _score_block(
                block, counts, retained_tokens + deleted_tokens, vocab_size, weights
            ),
            """doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,
            base_score DOUBLE, score DOUBLE""",
        )
        return materialize(
            scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )


def learn_weights(events: DataFrame, order: int) -> np.ndarray:
    """Fit maximum-likelihood mixture weights for the `estimate_<n>` columns of `events`, one row per `bucket`.

    Each EM iteration is one aggregation. One pseudo-count per bucket, split across its usable orders,
    keeps their weights positive and gives uniform weights to a bucket with no events.
    """
    orders = range(order + 1)
    order_mask = np.repeat(np.tri(order + 1), COUNT_BUCKETS, axis=0)
    weights = prior = order_mask / order_mask.sum(axis=1, keepdims=True)
    prev_log_likelihood = -np.inf
    while True:
        bucket_weights = F.from_json(
            F.lit(json.dumps(weights.tolist())), "ARRAY<ARRAY<DOUBLE>>"
        )[F.col("bucket")]
        terms = [bucket_weights[n] * F.col(f"estimate_{n}") for n in orders]
        mixture = sum(terms[1:], terms[0])
        bucket_stats = (
            events.groupBy("bucket")
            .agg(
                F.sum(F.ln(mixture)).alias("fit"),
                F.array(*(F.sum(term / mixture) for term in terms)).alias("shares"),
            )
            .collect()
        )
        expected_counts = prior.copy()
        for row in bucket_stats:
            expected_counts[row.bucket] += row.shares
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        log_likelihood = sum(row.fit for row in bucket_stats) / max(
            sum(sum(row.shares) for row in bucket_stats), 1
        )
        if log_likelihood - prev_log_likelihood < MIN_GAIN:
            return weights
        prev_log_likelihood = log_likelihood


def _document_start_offsets(block: Block) -> np.ndarray:
    return sizes_to_offsets(block.lengths + 1)[:-1]


def _lag_one_token(values: np.ndarray, block: Block, fill_value: int) -> np.ndarray:
    previous = np.roll(values, 1)
    previous[_document_start_offsets(block)] = fill_value
    return previous


def _hash_ngrams(block: Block, order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, for every length up to `order`."""
    ngrams = [np.insert(block.words, np.cumsum(block.lengths), END)]
    while len(ngrams) < order:
        ngrams.append(splitmix64(_lag_one_token(ngrams[-1], block, START)) + ngrams[0])
    return ngrams


def _counts_at_tokens(block: Block, counts: Sequence[np.ndarray]) -> list[np.ndarray]:
    ngrams = _hash_ngrams(block, len(counts))
    return [
        ngram_counts[np.unique(hashes, return_inverse=True)[1]]
        for ngram_counts, hashes in zip(counts, ngrams)
    ]


def _context_counts(
    block: Block, counts: Sequence[np.ndarray], total_tokens: int
) -> Iterator[np.ndarray]:
    """Yield, per order, the count of the (n-1)-gram ending at the previous token. START has the same count as END."""
    yield np.full(len(counts[0]), total_tokens)
    for lower_order_counts in counts[:-1]:
        yield _lag_one_token(lower_order_counts, block, counts[0][-1])


def _count_buckets(
    block: Block, counts: Sequence[np.ndarray], total_tokens: int
) -> np.ndarray:
    buckets = np.zeros(len(counts[0]), np.int32)
    for n, context_counts in enumerate(_context_counts(block, counts, total_tokens), 1):
        buckets = np.where(
            context_counts > 0, n * COUNT_BUCKETS + np.frexp(context_counts)[1], buckets
        )
    return buckets


def _ngram_probabilities(
    block: Block, counts: Sequence[np.ndarray], total_tokens: int, vocab_size: int
) -> Iterator[np.ndarray]:
    yield np.full(len(counts[0]), 1 / (vocab_size + 1))
    for ngram_counts, context_counts in zip(
        counts, _context_counts(block, counts, total_tokens)
    ):
        yield ngram_counts / np.maximum(context_counts, 1)


def _deleted_interpolation_events(
    block: Block,
    counts_by_split: Sequence[np.ndarray],
    total_tokens: int,
    vocab_size: int,
) -> Columns:
    counts = _counts_at_tokens(
        block, [ngram_counts[:, RETAINED] for ngram_counts in counts_by_split]
    )
    estimates = (
        probs.astype(np.float32)
        for probs in _ngram_probabilities(block, counts, total_tokens, vocab_size)
    )
    return [_count_buckets(block, counts, total_tokens), *estimates]


def _score_block(
    block: Block,
    counts_by_split: Sequence[np.ndarray],
    total_tokens: int,
    vocab_size: int,
    weights: np.ndarray,
) -> Columns:
    counts = _counts_at_tokens(
        block,
        [
            ngram_counts[:, RETAINED] + ngram_counts[:, DELETED]
            for ngram_counts in counts_by_split
        ],
    )
    buckets = _count_buckets(block, counts, total_tokens)
    starts = _document_start_offsets(block)
    estimates = _ngram_probabilities(block, counts, total_tokens, vocab_size)
    mixture = sum(
        weight[buckets] * probs for weight, probs in zip(weights.T, estimates)
    )
    return [
        *block.tags.flatten(),
        block.lengths + 1,
        np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
        np.full(len(starts), total_tokens),
        np.add.reduceat(
            np.log10((counts[0] + 1) / (total_tokens + vocab_size + 1)), starts
        ),
        np.add.reduceat(np.log10(mixture), starts),
    ]
