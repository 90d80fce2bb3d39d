"""Test the line-level edit-distance join against brute-force all-pairs Levenshtein distance."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    brute_force_components,
    documents,
    collect_ids_and_texts,
    nulls_last,
    edge_case_rows,
    random_text,
)
from tillroll.llm import line_dedup
from tillroll.llm.arrays import code_points
from tillroll.llm.edit_distance import MAX_EDITS, within_distance
from tillroll.llm.line_dedup import drop_duplicate_lines


def distance(one, other):
    previous_row = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        current_row = [i]
        for j, other_char in enumerate(other):
            current_row.append(
                min(
                    previous_row[j] + (char != other_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "\U0001f600"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def reference_dedup(rows, max_edits, chars_per_edit):
    first_positions = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        for line_no, line in enumerate(text.split("\n")):
            first_positions.setdefault(line, (nulls_last(doc_id), line_no))

    def is_similar(one, other):
        max_distance = min(max_edits, min(len(one), len(other)) // chars_per_edit)
        return (
            abs(len(one) - len(other)) <= max_distance
            and distance(one, other) <= max_distance
        )

    components = brute_force_components(filter(str.strip, first_positions), is_similar)
    retained_positions = {
        min(map(first_positions.get, members)) for members in components.values()
    }
    for doc_id, text in rows:
        lines = list(enumerate(text.split("\n")))
        removed_lines = [
            line_no
            for line_no, line in lines
            if line.strip() and (nulls_last(doc_id), line_no) not in retained_positions
        ]
        yield doc_id, "\n".join(
            line for line_no, line in lines if line_no not in removed_lines
        ), len(lines), removed_lines


@pytest.mark.parametrize("reach", [0, 1, 2, 3, 7, MAX_EDITS])
def test_banded_edit_distance_matches_reference(reach):
    rng = random.Random(reach)
    texts = [
        "".join(rng.choices("ab\0", k=rng.choice([0, 1, 3, 10, 31, 32, 33, 70])))
        for _ in range(400)
    ]
    edited_texts = [
        apply_random_edits(rng, text, rng.randint(0, 2 * reach + 2)) for text in texts
    ]
    max_distances = np.array([rng.randint(0, reach) for _ in texts])
    indices = np.arange(len(texts))
    actual = within_distance(
        *code_points(pa.array(texts + edited_texts)),
        indices,
        indices + len(texts),
        max_distances,
    )
    assert (
        actual.tolist()
        == (list(map(distance, texts, edited_texts)) <= max_distances).tolist()
    )


@pytest.mark.parametrize(
    "max_edits, chars_per_edit, tile_lines, crowded_lines",
    [(2, 10, 512, 4096), (3, 4, 5, 4096), (0, 1, 512, 4096), (3, 4, 512, 6)],
)
def test_removed_lines_match_brute_force(
    spark, monkeypatch, max_edits, chars_per_edit, tile_lines, crowded_lines
):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", crowded_lines)
    monkeypatch.setattr(line_dedup, "TILE_LINES", tile_lines)
    monkeypatch.setattr(line_dedup, "PAIRS_AT_ONCE", 100)
    rng = random.Random(6)
    originals = [
        random_text(rng, 20)[:length] for length in (3, 9, 10, 19, 20, 21, 30, 45)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randrange(6))
        for line in originals
        for _ in range(25)
    ] + ["", " \t"] * 5
    rng.shuffle(lines)
    rows = [
        (100 - start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    rows += [
        rows[0],
        (None, "\n".join([*originals, "a line of its own", "a line of its own"])),
    ]
    result_df = drop_duplicate_lines(documents(spark, rows), max_edits, chars_per_edit)
    expected = reference_dedup(rows, max_edits, chars_per_edit)
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "removed_lines"), expected
    )


def test_avoids_all_pairs_comparison_for_templated_lines(spark):
    """Comparing all pairs of these 60,000 synthetic log lines would take 1.8 billion comparisons."""
    line_expr = "concat('GET /static/images/thumbnails/', md5(string(id % 60000)), IF(id < 60000, ' 200 OK', ' 201 OK'))"
    result_df = drop_duplicate_lines(
        spark.range(60_010).selectExpr("id AS doc_id", f"{line_expr} AS text")
    )
    assert_rows_equal(
        result_df.filter("text = ''").select("doc_id"), zip(range(60_000, 60_010))
    )


def test_preserves_edge_case_rows_and_compares_long_lines_in_full(spark):
    near_duplicate = "z" * 30_000 + "y" + "z" * 2000 + "y" + "z" * 37_998
    distinct_line = "z" * 69_990 + "x" * 10
    result_df = drop_duplicate_lines(
        documents(
            spark,
            [
                *edge_case_rows(),
                (9006, f"start\n{near_duplicate}"),
                (9007, distinct_line),
            ],
        )
    )
    assert_rows_equal(
        collect_ids_and_texts(result_df.drop("n_lines", "removed_lines")),
        [*edge_case_rows(), (9006, "start"), (9007, distinct_line)],
    )
    assert_rows_equal(
        result_df.filter("doc_id IN (9000, 9001)").select("n_lines", "removed_lines"),
        [(0, [])] * 2,
    )


def test_handles_empty_input_and_requires_exact_match_for_short_lines(spark):
    assert_rows_equal(
        drop_duplicate_lines(documents(spark, [(1, "yes\nyet\nyes")])).select("text"),
        [("yes\nyet",)],
    )
    assert drop_duplicate_lines(documents(spark, [])).isEmpty()
