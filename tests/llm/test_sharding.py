"""Tests for the Feistel permutation and the shard assignment built on it."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, collect_ids_and_texts, edge_case_rows
from tillroll.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 5000])
def test_permutation_is_invertible_for_any_size(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert (
        sorted(positions) == list(indices)
        and (permutation.backward(positions) == indices).all()
    )


def test_permutation_is_uncorrelated_and_seed_dependent():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(10**15, seed).forward(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [indices, positions_a, np.roll(positions_a, 1), positions_b]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03 and positions_a.max() < 10**15
    with pytest.raises(ValueError):
        FeistelPermutation(5).forward(np.array([5]))


@pytest.mark.parametrize("partitions", [1, 7])
def test_shard_and_slot_are_derived_from_row_number(spark, partitions):
    ids = [n * n - 50 for n in range(500)]
    positions = (
        FeistelPermutation(len(ids), seed=4).forward(np.arange(len(ids))).tolist()
    )
    docs = documents(spark, [(doc_id, "same text") for doc_id in ids]).repartition(
        partitions
    )
    shards_df = assign_shards(docs, 24, seed=4).select("doc_id", "slot", "shard")
    assert_rows_equal(
        shards_df,
        [(doc_id, *divmod(position, 24)) for doc_id, position in zip(ids, positions)],
    )


def test_edge_case_rows_get_unique_slots(spark):
    rows = edge_case_rows() + [(1, "repeated")] * 40
    shards_df = assign_shards(
        documents(spark, rows).withColumn("shard", F.lit("replaced")), 5
    )
    assert_rows_equal(collect_ids_and_texts(shards_df.drop("shard", "slot")), rows)
    assert_rows_equal(
        shards_df.select("slot", "shard"),
        [divmod(position, 5) for position in range(len(rows))],
    )
    assert assign_shards(documents(spark, []), 5).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, [(n, str(n)) for n in range(90)]), str(tmp_path / "out"), 3
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(30))
