"""Replay of archived rows as a stream, to backfill a new target or rebuild a lost one."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.sources.feeds import BATCH_FILL_RATIO, MAX_FILE_ROWS, Feed
from tillroll.sources.tables import BatchTable
from tillroll.streaming.runtime import RunningJob, StreamOptions, start_query

# A backfill commits progress in at least this many batches and keeps state partitions within these sizes.
MIN_BATCHES = 3
MIN_KEYS_PER_STATE_PARTITION = 15_000
MAX_KEYS_PER_STATE_PARTITION = 20_000_000


class StreamSizing:
    """Batch size and state partition count for backfilling `row_count` rows on the available cores."""

    def __init__(
        self, spark: SparkSession, row_count: int, batch_limit: int | None = None
    ):
        cores = spark.sparkContext.defaultParallelism
        target_batch_size = math.ceil(row_count / MIN_BATCHES / BATCH_FILL_RATIO) + 2
        self.batch_limit = batch_limit or min(target_batch_size, cores * MAX_FILE_ROWS)
        parallelism = min(cores, row_count // MIN_KEYS_PER_STATE_PARTITION)
        self.state_partitions = max(
            parallelism, row_count // MAX_KEYS_PER_STATE_PARTITION + 1
        )

    def options(self, checkpoint: str) -> StreamOptions:
        """Return options that run batches back to back and stop once the backlog is drained."""
        return StreamOptions(
            checkpoint, None, drain=True, state_partitions=self.state_partitions
        )


class Replay:
    """Streams an archive's `parts` in sequence, each in ascending `position` order, for one job to drain."""

    def __init__(
        self,
        parts: Sequence[DataFrame],
        position: Column,
        path: str,
        batch_limit: int | None = None,
    ):
        spark = parts[0].sparkSession
        parts_by_index = dict(enumerate(parts))
        sizing = StreamSizing(spark, sum(part.count() for part in parts), batch_limit)
        self.feed = Feed(
            spark,
            f"{path}/feed",
            parts[0].schema,
            parts_by_index.get,
            position,
            sizing.batch_limit,
        )
        self.options = sizing.options(f"{path}/checkpoint").fed_by(self.feed)

    def stream(self) -> DataFrame:
        """Return the archived rows as an ordered stream."""
        return self.feed.stream()


def start_copy(
    stream: DataFrame, target: BatchTable, options: StreamOptions
) -> RunningJob:
    """Start a job that appends every row to `target` unchanged, under its micro-batch ID."""
    target.create(stream.schema)
    return RunningJob(options, start_query(stream, target.append, options))
