"""Test the quality and toxicity classifiers on held-out documents.

The low-quality text and the insults are synthetic.
"""

import random

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    collect_ids_and_texts,
    make_labels_df,
    edge_case_rows,
    random_text,
)
from tillroll.llm.attention import ForwardPass, Weights, init_weights
from tillroll.llm.labelled import SampleBounds, sample_labelled_documents
from tillroll.llm.quality import (
    PASSAGE_WORDS,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tillroll.llm.toxicity import fit_toxicity, score_toxicity
from tillroll.sources.scratch import Scratch

CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
INSULTS = ["grubwad", "snarfpig", "dunzbucket"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(values + rng.normal(0, 0.3, values.shape) for values in init_weights(5, rng))
    )
    instances = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 0.5])

    def loss():
        scores = ForwardPass(weights, instances, sizes).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for values, gradient in zip(
        weights, ForwardPass(weights, instances, sizes).gradients(labels)
    ):
        step = 1e-7 * rng.normal(size=values.shape)
        initial_loss = loss()
        values += step
        assert loss() - initial_loss == pytest.approx((gradient * step).sum(), rel=1e-3)
        values -= step


def test_attention_identifies_low_quality_passage(spark):
    rng = random.Random(10)
    bad_passage_by_doc = {n: rng.randrange(8) for n in range(0, 300, 3)}

    def make_text(doc_id):
        passages = [random_text(rng, PASSAGE_WORDS) for _ in range(8)]
        if doc_id in bad_passage_by_doc:
            passages[bad_passage_by_doc[doc_id]] = " ".join(
                [random_text(rng, 2)] * (PASSAGE_WORDS // 2)
            )
        return "\n".join(passages)

    rows = [(n, make_text(n)) for n in range(300)]
    model = fit_quality(
        documents(spark, rows),
        make_labels_df(
            spark, [(n, int(n not in bad_passage_by_doc)) for n in range(200)]
        ),
    )
    held_out_df = documents(spark, rows[200:])
    assert_rows_equal(
        collect_ids_and_texts(drop_low_quality(held_out_df, model)),
        [row for row in rows[200:] if row[0] not in bad_passage_by_doc],
    )
    rejected_df = (
        score_quality(held_out_df, model)
        .filter("score < 0.3")
        .select("doc_id", "n_passages", "key_passage")
    )
    assert_rows_equal(
        rejected_df,
        [
            (n, 8, passage_index)
            for n, passage_index in bad_passage_by_doc.items()
            if n >= 200
        ],
    )


def test_detects_insults_regardless_of_case_and_text_length(spark):
    rng = random.Random(11)
    rows = [
        (
            n,
            f"{random_text(rng, 40)} {'' if n % 4 else rng.choice(INSULTS)} {random_text(rng, 40)}",
        )
        for n in range(500)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)]),
    )
    long_text = random_text(rng, 50_000)
    held_out_rows = [
        *rows[400:],
        (600, f"{long_text} GRUBWAD!"),
        (601, long_text),
        (604, "snarfpigs"),
        (605, None),
    ]
    result_df = score_toxicity(documents(spark, held_out_rows), model).selectExpr(
        "doc_id", "score >= 0.5"
    )
    assert_rows_equal(result_df, [(n, n % 4 == 0) for n, _ in held_out_rows])
    assert (model.ratios[np.argsort(model.weights)[-5:]] > 2).all()


def test_distinguishes_insult_from_benign_word_containing_it(spark):
    rng = random.Random(12)
    injected_words = ["grubwad", "sgrubwads", "", ""]
    rows = [
        (n, f"{random_text(rng, 20)} {injected_words[n % 4]} {random_text(rng, 20)}")
        for n in range(400)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)]),
    )
    words = [
        "(grubwad)",
        "you,Grubwad!",
        "\N{NO-BREAK SPACE}grubwad\U0001f600",
        "sgrubwads",
        "Sgrubwads.",
    ]
    held_out_df = documents(
        spark, [(n, f"{random_text(rng, 40)} {word}") for n, word in enumerate(words)]
    )
    assert_rows_equal(
        score_toxicity(held_out_df, model).selectExpr("doc_id", "score >= 0.5"),
        [(n, n < 3) for n in range(5)],
    )


def test_toxicity_score_is_max_passage_score(spark):
    rng = random.Random(13)
    rows = [
        (n, f"{random_text(rng, 49)} {random_text(rng, 1) if n % 4 else INSULTS[0]}")
        for n in range(200)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)]),
    )
    clean, mild, severe = (
        " ".join([random_text(rng, 50 - count), *[INSULTS[0]] * count])
        for count in (0, 1, 2)
    )
    texts = [
        clean,
        mild,
        severe,
        *(
            "\n".join(passages)
            for passages in ([clean] * 9, [mild] * 9, [clean, mild, severe])
        ),
    ]
    result_df = score_toxicity(documents(spark, list(enumerate(texts))), model).orderBy(
        "doc_id"
    )
    scores = [row.score for row in result_df.collect()]
    assert model.usual_words == 50
    assert scores[0] < 0.5 < scores[1] < scores[2] and scores[3:] == scores[:3]


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_fits_edge_case_rows_and_scores_depend_only_on_text(spark, fit, score):
    labels = [
        (9000, 0),
        (9001, None),
        (9003, 1),
        (9003, 0),
        (9004, 1),
        (9005, 0),
        (None, 1),
        (12345, 1),
    ]
    model = fit(documents(spark, edge_case_rows()), make_labels_df(spark, labels))
    scored_rows = score(documents(spark, edge_case_rows()), model).collect()
    assert_rows_equal(
        [(row.doc_id, 0 <= row.score <= 1) for row in scored_rows],
        [(doc_id, True) for doc_id, _ in edge_case_rows()],
    )
    same_id_df = score(
        documents(spark, [(1, text or "") for _, text in edge_case_rows()]).coalesce(1),
        model,
    )
    assert_rows_equal(same_id_df.select("score"), [(row.score,) for row in scored_rows])


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_handles_empty_inputs_and_single_class_labels(spark, fit, score):
    docs = documents(spark, [(1, "some words"), (2, None)])
    untrained_model = fit(documents(spark, []), make_labels_df(spark, []))
    assert_rows_equal(
        score(docs, untrained_model).select("doc_id", "score"), [(1, 0.5), (2, 0.5)]
    )
    assert score(documents(spark, []), untrained_model).collect() == []
    assert (
        score(docs, fit(docs, make_labels_df(spark, [(1, 0), (2, 0)])))
        .filter("score > 0.1")
        .isEmpty()
    )


def test_sample_respects_count_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [(n, "x" * 100) for n in range(50)])
    labels = make_labels_df(spark, [(n, 1) for n in range(99)])
    with Scratch(spark) as scratch:
        count_limited_rows = sample_labelled_documents(
            docs, labels, SampleBounds(documents=7), scratch
        ).collect()
        byte_limited_df = sample_labelled_documents(
            docs.repartition(5), labels, SampleBounds(text_bytes=799), scratch
        )
        assert len(count_limited_rows) == 7
        assert_rows_equal(byte_limited_df, count_limited_rows)
