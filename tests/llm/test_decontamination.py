"""Test benchmark n-gram matching against a brute-force search."""

import random

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    collect_ids_and_texts,
    edge_case_rows,
    random_text,
    tokenize_words,
)
from tillroll.llm import decontamination
from tillroll.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_report(doc_id, text, items):
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, WORD_PATTERN)
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    question = random_text(rng, 20)
    short_question = random_text(rng, 13)
    null_id_question = random_text(rng, 14)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (3, short_question),
        (None, null_id_question),
        (4, "École 42!"),
        (5, "X"),
    ]
    items += [(6, None), (7, " ?! "), (8, "école")]
    rows = [
        (1, question.title().replace("Vé", "vé").replace(" ", " ,_\n")),
        (2, " ".join(question.split()[:12])),
        (3, f"{random_text(rng, 247)} {short_question}"),
        (4, f"{random_text(rng, 248)} {short_question}"),
        (
            5,
            f"{random_text(rng, 255)} {question} {question} {random_text(rng, 300)} {short_question}",
        ),
        (6, "... ÉCOLE-42 École 421"),
        (7, null_id_question),
        (7, null_id_question),
        (7, "the same id with a clean text"),
        (None, short_question),
    ]
    return rows + edge_case_rows(), items


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 1200])
def test_report_matches_brute_force_search(spark, corpus, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rows, items = corpus
    expected = [reference_report(*row, items) for row in rows]
    assert [row[-1] for row in expected[:4]] == [True, False, True, False]
    assert_rows_equal(
        find_contamination(documents(spark, rows), documents(spark, items, "item_id")),
        expected,
    )


def test_drops_only_contaminated_rows(spark, corpus):
    rows, items = corpus
    clean_df = drop_contaminated(
        documents(spark, rows), documents(spark, items, "item_id")
    )
    assert_rows_equal(
        collect_ids_and_texts(clean_df),
        [row for row in rows if not reference_report(*row, items)[-1]],
    )


def test_removes_benchmark_spans_and_preserves_other_text(spark):
    benchmark_df = documents(spark, [(1, "red green blue black")], "item_id")
    expected_by_input = {
        "- Before: RED, green; blue black. After\n": "- Before: After\n",
        "green blue black": "",
        "red green, not blue ": "red green, not blue ",
        None: None,
    }
    result_df = remove_benchmark_spans(
        documents(spark, list(enumerate(expected_by_input))),
        benchmark_df,
        window_words=3,
    )
    assert_rows_equal(
        collect_ids_and_texts(result_df), enumerate(expected_by_input.values())
    )


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), documents(spark, [], "item_id")
    )
    assert_rows_equal(result_df, [(1, 2, 0, [], False)])
    assert find_contamination(
        documents(spark, []), documents(spark, [(1, "a b")], "item_id")
    ).isEmpty()
