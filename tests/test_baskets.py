"""Tests for market basket analysis against brute-force itemset counts in plain Python."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.comparing import assert_rows_equal
from tests.samples import make_df
from tillroll.operators import baskets
from tillroll.operators.baskets import (
    Baskets,
    find_frequent_itemsets,
    find_product_families,
)
from tillroll.operators.components import find_connected_components


@pytest.fixture(scope="module")
def contents():
    """Return many small baskets, a few large ones, and one containing every product."""
    rng = random.Random(5)
    codes = [f"P{number:02}" for number in range(16)]
    sizes = [rng.randint(1, 4) for _ in range(90)] + [9, 10, 11, 11, 12, 13, len(codes)]
    return [sorted(rng.sample(codes, size)) for size in sizes]


def make_baskets(spark, contents, **options) -> Baskets:
    rows = [
        (str(invoice_no), code)
        for invoice_no, codes in enumerate(contents)
        for code in codes
    ]
    return Baskets(
        make_df(spark, "invoice_no STRING, stock_code STRING", rows + rows[::3]),
        **options,
    )


def count_itemsets(contents, size: int) -> Counter:
    return Counter(
        itemset for basket in contents for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize(
    ("large_basket", "at_least"), [(100, 5), (8, 5), (2, 3), (8, 1)]
)
def test_pair_counts_are_exact_for_any_large_basket_threshold(
    spark, contents, large_basket, at_least
):
    pairs = make_baskets(spark, contents, large_basket=large_basket).pairs(at_least)
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(contents, 2).items()
        if count >= at_least
    ]
    assert_rows_equal(pairs.select("code_a", "code_b", "pair_baskets"), expected)


@pytest.mark.parametrize("large_basket", [2, 100])
def test_pair_counts_are_exact_with_blocking_and_jaccard_threshold(
    spark, contents, monkeypatch, large_basket
):
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", 3)
    item_counts = count_itemsets(contents, 1)
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(contents, 2).items()
        if count >= 3
        and 5 * count >= item_counts[pair[:1]] + item_counts[pair[1:]] - count
    ]
    pairs = make_baskets(spark, contents, large_basket=large_basket).pairs(
        3, Fraction(1, 5)
    )
    assert 0 < len(expected) < len(count_itemsets(contents, 2))
    assert_rows_equal(pairs.select("code_a", "code_b", "pair_baskets"), expected)


def test_few_huge_invoices_generate_no_candidate_family_pairs(spark, monkeypatch):
    huge_df = spark.range(12_000).selectExpr(
        "string(id DIV 4000) AS invoice_no", "string(id % 4000) AS stock_code"
    )
    single_item_df = spark.range(80_000).selectExpr(
        "string(id + 3) AS invoice_no", "string(id % 4000) AS stock_code"
    )
    original_fn = baskets._meetings
    candidate_counts = []

    def record_candidate_count(*args):
        candidate_counts.append(original_fn(*args).count())
        return original_fn(*args)

    monkeypatch.setattr(baskets, "_meetings", record_candidate_count)
    assert_rows_equal(
        find_product_families(Baskets(huge_df.union(single_item_df)))
        .groupBy("family_size")
        .count(),
        [(1, 4000)],
    )
    assert candidate_counts == [0]


def test_invoice_with_every_product_avoids_pair_explosion(spark):
    """Self-joining the invoice's 200,000 lines would produce 20 billion pairs."""
    all_products_df = spark.range(200_000).selectExpr(
        "'all' AS invoice_no", "string(id) AS stock_code"
    )
    two_item_df = spark.range(400_000).selectExpr(
        "string(id DIV 2) AS invoice_no", "string(id % 200000) AS stock_code"
    )
    pairs = Baskets(all_products_df.union(two_item_df)).pairs(3)
    assert_rows_equal(pairs.groupBy("pair_baskets").count(), [(3, 100_000)])


def test_frequent_itemsets_up_to_size_five(spark, contents):
    expected = [
        (list(itemset), size, count, count / len(contents))
        for size in range(2, 6)
        for itemset, count in count_itemsets(contents, size).items()
        if count >= 5
    ]
    assert any(size == 5 for _, size, *_ in expected)
    assert_rows_equal(find_frequent_itemsets(make_baskets(spark, contents)), expected)


def test_connected_components_of_shuffled_chain_star_and_pair(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(500, 599)),
        (701, 700),
    ]
    roots = find_connected_components(make_df(spark, "a INT, b INT", edges))
    assert_rows_equal(roots.groupBy("root").count(), [(0, 300), (500, 100), (700, 2)])
