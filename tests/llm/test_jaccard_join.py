"""Test the signature-tree Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    brute_force_components,
    documents,
    collect_ids_and_texts,
    nulls_last,
    edge_case_rows,
    random_text,
    tokenize_words,
)
from tillroll.llm import jaccard_join, word_blocks
from tillroll.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tillroll.llm.signature_tree import SignatureTrees, build_bitmaps


def reference_clusters(rows, shingle_size, threshold_pct):
    tokenized_texts = [tokenize_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized_texts
    ]

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    components = brute_force_components(range(len(rows)), is_similar)
    return [
        (
            rows[n][0],
            len(shingle_sets[n]),
            min((rows[member][0] for member in members), key=nulls_last),
            sum(is_similar(n, member) for member in members - {n}),
        )
        for n, members in components.items()
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["one two", "ONE\ttwo", "one two three", "one"]
    for length, num_copies in [(12, 10), (60, 30), (150, 120)]:
        original = random_text(rng, length).split()
        for _ in range(num_copies):
            words = original[: length - rng.randrange(3)]
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["typo", random_text(rng, 1)]
                )
            texts.append(" ".join(words))
    # Add a transitive chain with disjoint ends, two templates with serial numbers, and pairs at the threshold.
    chain = random_text(rng, 200).split()
    texts += [" ".join(chain[start : start + 70]) for start in range(0, 130, 3)]
    texts += [
        f"{template} #{serial}"
        for template in (random_text(rng, 8), random_text(rng, 40))
        for serial in range(20)
    ]
    texts += [" ".join(f"w{n}" for n in range(count)) for count in (10, 11, 12, 14)]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *edge_case_rows()]


@pytest.mark.parametrize(
    "size, percent, tile_sets", [(3, 90, 1024), (5, 80, 16), (1, 50, 40)]
)
def test_clusters_and_edge_counts_match_brute_force(
    spark, rows, monkeypatch, size, percent, tile_sets
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", tile_sets)
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 20_000)
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows), size, percent / 100),
        reference_clusters(rows, size, percent),
    )


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(4)
    text, other_text, null_id_text = (random_text(rng, 80) for _ in range(3))
    expected = [
        (2, text),
        (2, other_text),
        (None, null_id_text),
        (7, None),
        (8, ""),
        (8, ""),
    ]
    duplicates = [(2, text), (5, f"{text} more"), (None, text), (None, null_id_text)]
    assert_rows_equal(
        collect_ids_and_texts(
            drop_near_duplicates(documents(spark, duplicates + expected))
        ),
        expected,
    )


def test_deduplication_matches_brute_force_with_small_tiles(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 6)
    reindexed_rows = [(n, text) for n, (_, text) in enumerate(rows)]
    expected_ids = {
        component for _, _, component, _ in reference_clusters(reindexed_rows, 5, 80)
    }
    assert_rows_equal(
        drop_near_duplicates(documents(spark, reindexed_rows)).select("doc_id"),
        zip(expected_ids),
    )


def test_handles_empty_input_and_blank_texts(spark):
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, [(1, None), (2, " ")])),
        [(1, 0, 1, 0), (2, 0, 2, 0)],
    )
    assert cluster_near_duplicates(documents(spark, []), 3, 0.9).isEmpty()


def test_signature_trees_prune_most_pairs_without_false_negatives():
    rng = random.Random(5)
    token_ranges = [
        range(1000 * group, 1000 * group + rng.choice([20, 40, 80]))
        for group in range(12)
    ]
    sets = [
        set(rng.sample(tokens, len(tokens) - rng.randrange(4)))
        for tokens in token_ranges
        for _ in range(60)
    ]
    rng.shuffle(sets)
    sizes = np.array(list(map(len, sets)))
    trees = SignatureTrees(
        build_bitmaps(np.concatenate(list(map(list, sets))), sizes),
        sizes,
        Fraction(9, 10),
    )
    root = trees.build(np.arange(len(sets)))
    leaf_pairs = list(trees.similar(root, root))
    actual = [
        sorted((left[row], right[column]))
        for left, right, mask in leaf_pairs
        for row, column in np.argwhere(mask)
    ]
    all_pairs = list(combinations(range(len(sets)), 2))
    assert sorted(actual) == [
        [a, b]
        for a, b in all_pairs
        if 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])
    ]
    assert sum(mask.size for _, _, mask in leaf_pairs) < len(all_pairs) / 2
