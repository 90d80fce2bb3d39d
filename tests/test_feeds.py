"""Tests that feeds preserve ordering and respect the batch limit for any positions and file modification times."""

import os
import random
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.samples import make_df
from tillroll.sources.feeds import Feed, compute_batch_bounds
from tillroll.sources.tables import BatchTable
from tillroll.streaming.replay import Replay, start_copy


@pytest.mark.parametrize("limit", [1, 7, 500])
def test_batches_respect_limit_at_extreme_positions(spark, limit):
    positions = (
        [n**3 for n in range(-1000, 1000)]
        + [2**63 - 1 - n for n in range(1500)]
        + [-(2**63), 2**53 + 1]
    )
    df = make_df(spark, "position BIGINT", zip(positions)).repartition(5)
    bounds = compute_batch_bounds(df, F.col("position"), limit)
    assert (
        max(Counter(bisect_left(bounds, position) for position in positions).values())
        <= limit
    )


def test_replay_tolerates_shuffled_mtimes_and_failure_before_commit(
    spark, tmp_path, monkeypatch
):
    source_df = spark.range(100).repartition(3)
    target = BatchTable(spark, tmp_path / "target")
    original_advance = Feed.advance
    rng = random.Random(1)

    def run_copy():
        replay = Replay([source_df], F.col("id"), str(tmp_path), batch_limit=20)
        stream = replay.stream()
        for file in (tmp_path / "feed").rglob("*.parquet"):
            os.utime(file, (0, rng.choice([1, 10**6, 2 * 10**9])))
        start_copy(stream, target, replay.options).wait()

    def advance_with_failure(feed, batch_id):
        original_advance(feed, batch_id)
        assert batch_id != 2, "A made-up failure."

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Feed, "advance", advance_with_failure)
        run_copy()
    run_copy()
    ids, batch_ids = zip(*target.read().orderBy("id").collect())
    assert ids == tuple(range(100)) and list(batch_ids) == sorted(batch_ids)
    assert max(Counter(batch_ids).values()) <= 20
    assert len(list((tmp_path / "feed" / "open").iterdir())) == 2
