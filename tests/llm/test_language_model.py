"""Test deleted interpolation against a dictionary-based reference model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows, random_text, tokenize_words
from tillroll.llm import language_model, word_blocks
from tillroll.llm.language_model import (
    COUNT_BUCKETS,
    DELETED_INTERPOLATION_FOLDS,
    learn_weights,
    score_documents,
)


class ReferenceTrigramModel:
    """Count-based trigram model. BOS and EOS tokens are integers so they cannot collide with words."""

    def __init__(self, texts):
        self.ngrams = Counter(
            trigram[start:]
            for text in texts
            for trigram in trigrams(text)
            for start in range(3)
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.tokens = self.contexts[()]
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.ngrams)

    def event(self, trigram, vocab_size):
        bucket, estimates = 0, [1 / (vocab_size + 1)]
        for n in (1, 2, 3):
            context_count = self.contexts[trigram[-n:-1]]
            estimates.append(
                self.ngrams[trigram[-n:]] / context_count if context_count else 0.0
            )
            bucket = (
                n * COUNT_BUCKETS + context_count.bit_length()
                if context_count
                else bucket
            )
        return bucket, estimates

    def probability(self, trigram, weights):
        bucket, estimates = self.event(trigram, self.vocabulary)
        return float(weights[bucket] @ estimates)


def trigrams(text):
    tokens = [0, 0, *tokenize_words(text), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def test_events_and_scores_match_reference_model(spark, monkeypatch):
    rng = random.Random(1)
    phrases = [random_text(rng, 6) for _ in range(15)]
    rows = [
        (n, " ".join([*rng.choices(phrases, k=4), random_text(rng, 5)]))
        for n in range(200)
    ] + edge_case_rows()
    captured = {}

    def spy_learn_weights(events, order):
        captured.update(events=events.collect(), weights=learn_weights(events, order))
        return captured["weights"]

    monkeypatch.setattr(language_model, "learn_weights", spy_learn_weights)
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 4000)
    docs = documents(spark, rows)
    result_df = score_documents(docs, F.col("doc_id") % 7 == 3)

    def is_held_out(doc_id):
        return doc_id is not None and doc_id >= 0 and doc_id % 7 == 3

    fold_rows = docs.select(
        "doc_id", "text", F.xxhash64("doc_id") % DELETED_INTERPOLATION_FOLDS == 0
    ).collect()
    train_rows = [
        (text, in_deleted_fold)
        for doc_id, text, in_deleted_fold in fold_rows
        if not is_held_out(doc_id)
    ]
    model = ReferenceTrigramModel(text for text, _ in train_rows)
    retained_model = ReferenceTrigramModel(
        text for text, in_deleted_fold in train_rows if not in_deleted_fold
    )
    deleted_trigrams = [
        trigram
        for text, in_deleted_fold in train_rows
        if in_deleted_fold
        for trigram in trigrams(text)
    ]
    events = [
        retained_model.event(trigram, model.vocabulary) for trigram in deleted_trigrams
    ]
    assert_rows_equal(
        captured["events"],
        [(bucket, *np.float32(estimates).tolist()) for bucket, estimates in events],
    )

    def build_expected_row(doc_id, text):
        counts = [model.ngrams[trigram[-1:]] for trigram in trigrams(text)]
        unigram_log_prob = sum(
            math.log10((count + 1) / (model.tokens + model.vocabulary + 1))
            for count in counts
        )
        log_prob = sum(
            math.log10(model.probability(trigram, captured["weights"]))
            for trigram in trigrams(text)
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(counts),
            sum(map(bool, counts)),
            model.tokens,
            unigram_log_prob,
            log_prob,
        )

    assert_rows_equal(
        result_df.drop("perplexity"), [build_expected_row(*row) for row in rows]
    )
    outcomes = [ngram[0] for ngram in model.ngrams if len(ngram) == 1] + ["never-seen"]
    for context in [
        (0, 0),
        tuple(phrases[0].split()[:2]),
        ("never-seen", "the"),
        ("the", "never-seen"),
    ]:
        assert sum(
            model.probability((*context, word), captured["weights"])
            for word in outcomes
        ) == pytest.approx(1)


def test_learns_weights_per_bucket(spark):
    # The unigram estimate explains 90% of the events in one bucket and 10% in the other.
    events = [(COUNT_BUCKETS + 1, 0.001, float(n < 900)) for n in range(1000)]
    events += [(COUNT_BUCKETS + 2, 0.001, float(n < 100)) for n in range(1000)]
    weights = learn_weights(
        spark.createDataFrame(events, "bucket INT, estimate_0 FLOAT, estimate_1 FLOAT"),
        1,
    )
    assert weights[COUNT_BUCKETS + 1 : COUNT_BUCKETS + 4, 1] == pytest.approx(
        [0.9, 0.1, 0.5], abs=0.01
    )
    assert weights[0].tolist() == [1, 0]


def test_handles_empty_training_set(spark):
    result_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(True), order=2
    )
    assert_rows_equal(
        result_df,
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert score_documents(documents(spark, []), F.lit(False), order=1).isEmpty()
