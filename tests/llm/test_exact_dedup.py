"""Test exact deduplication against a pure Python group-by, for both heavy hitters and infrequent keys."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    collect_ids_and_texts,
    nulls_last,
    edge_case_rows,
)
from tillroll.llm import exact_dedup
from tillroll.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)


def text_digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).hexdigest()


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        groups[text_digest(text)].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), n == 0, digest)
        for digest, ids in groups.items()
        for n, doc_id in enumerate(ids)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    whitespace = [" ", "  ", "\n", " \t", "\r\n ", "\x0b", "\x0c"]
    hot_rows = [(n, f"hot{rng.choice(whitespace)}text") for n in range(10, 210)]
    cold_rows = [(300 + n, f"text {rng.randrange(150)}") for n in range(300)]
    hot_variants = [
        (1, "hot text "),
        (2, "Hot text"),
        (3, "hot\xa0text"),
        (4, "hot\x1ctext"),
        (None, "hot text"),
    ]
    return [
        *hot_rows,
        hot_rows[0],
        hot_rows[1],
        *cold_rows,
        *hot_variants,
        *[(None, "no id at all")] * 150,
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("counters", [1, 8, exact_dedup.MISRA_GRIES_COUNTERS])
def test_groups_match_reference_regardless_of_heavy_hitter_count(spark, rows, counters):
    expected = reference_duplicate_groups(rows)
    assert_rows_equal(mark_exact_duplicates(documents(spark, rows), counters), expected)
    deduplicated = [
        (doc_id, text_digest(text))
        for doc_id, text in collect_ids_and_texts(
            drop_exact_duplicates(documents(spark, rows), counters)
        )
    ]
    assert_rows_equal(deduplicated, [(row[0], row[-1]) for row in expected if row[3]])


@pytest.mark.parametrize("counters", [3, 20])
def test_misra_gries_finds_all_heavy_hitters(spark, monkeypatch, counters):
    monkeypatch.setattr(exact_dedup, "_CHUNK_ROWS", 64)
    rng = random.Random(counters)
    keys = [str(int(rng.paretovariate(0.6))) for _ in range(3000)]
    digests_df = spark.createDataFrame(
        list(enumerate(keys)), "doc_id LONG, text_sha256 STRING"
    )
    heavy_hitters = [
        (key, keys.index(key), count)
        for key, count in Counter(keys).items()
        if count * (counters + 1) > 3000
    ]
    assert heavy_hitters
    assert_rows_equal(find_heavy_hitters(digests_df, counters), heavy_hitters)


def test_handles_empty_input(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )
