"""Helpers for starting streaming queries and awaiting their termination."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import SHUFFLE_SETTING, cached, session_settings
from tillroll.sources.feeds import Feed

DEFAULT_TRIGGER_INTERVAL = "10 seconds"
POLL_SECONDS = 5
_DRAIN_POLL_SECONDS = 0.1

_STREAM_SETTINGS = {
    # Defer state eviction to the next non-empty batch, so that a feed has rows for every batch ID.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Use RocksDB, since the state of an unbounded stream eventually outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# RocksDB writes a tombstone for every deleted key, and a prefix scan must skip all tombstones up to the
# next live key. Compaction removes them, but Spark only compacts when it takes a snapshot.
_COMPACTION_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}
# A stateful query disables adaptive query execution (AQE) in its session. Batch work in a sink is
# stateless and needs AQE to coalesce small partitions and split skewed ones.
_SINK_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# A sink receives the micro-batch DataFrame and batch ID. A counted sink also receives the row count.
Sink = Callable[[DataFrame, int], None]
CountedSink = Callable[[DataFrame, int, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    With `drain`, the job stops once it has caught up. Without a `trigger_interval`, batches run back
    to back. `state_partitions` defaults to the session's shuffle partition count and is fixed by a
    checkpoint's first run. A job that reads a feed must set `feed` so that it advances after each batch.
    `compact_state` removes tombstones from the state store after every batch.
    """

    checkpoint: str
    trigger_interval: str | None = DEFAULT_TRIGGER_INTERVAL
    drain: bool = False
    state_partitions: int | None = None
    feed: Feed | None = None
    compact_state: bool = False

    def fed_by(self, feed: Feed | None) -> "StreamOptions":
        """Return a copy of these options with `feed` set."""
        return replace(self, feed=feed)

    def for_follower(self) -> "StreamOptions":
        """Return options for a downstream query that consumes the first query's output."""
        interval = None if self.drain else self.trigger_interval
        return StreamOptions(
            f"{self.checkpoint}/follower",
            interval,
            state_partitions=self.state_partitions,
        )

    @property
    def ends_by_itself(self) -> bool:
        """Whether Spark stops the query automatically once the backlog is processed."""
        return self.drain and self.trigger_interval is None and self.feed is None


def start_query(
    stream: DataFrame, sink: Sink, options: StreamOptions, output_mode: str = "update"
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `sink`. The last batch may be replayed after a restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, _SINK_SETTINGS):
            sink(batch_df, batch_id)
        if options.feed:
            options.feed.advance(batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if options.ends_by_itself:
        writer.trigger(availableNow=True)
    elif options.trigger_interval:
        writer.trigger(processingTime=options.trigger_interval)
    settings = _STREAM_SETTINGS | (
        _COMPACTION_SETTINGS if options.compact_state else {}
    )
    if options.state_partitions:
        settings[SHUFFLE_SETTING] = str(options.state_partitions)
    # The query keeps a copy of the settings it starts with.
    with session_settings(stream.sparkSession, settings):
        return writer.start(checkpointLocation=options.checkpoint)


def start_counted_query(
    stream: DataFrame,
    sink: CountedSink,
    options: StreamOptions,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a stateful query that transforms, caches and counts each micro-batch before calling `sink`.

    The count forces evaluation of the whole batch, even if the sink skips it as already written.
    Spark only commits a batch's state once it has been fully evaluated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_SETTING))
        )
        # Coalescing also clears the batch's sort order, which may reference source columns and prevent caching.
        with cached(transform(batch_df).coalesce(num_partitions)) as cached_df:
            sink(cached_df, batch_id, cached_df.count())

    return start_query(stream, process_batch, options, output_mode)


@dataclass(frozen=True)
class RunningJob:
    """A job's source query (`leader`) and the downstream queries that consume its output (`followers`)."""

    options: StreamOptions
    leader: StreamingQuery
    followers: Sequence[StreamingQuery] = ()

    @classmethod
    def ahead_of(
        cls,
        follower: StreamingQuery,
        start_leader: Callable[[], StreamingQuery],
        options: StreamOptions,
    ) -> "RunningJob":
        """Start the leader query for a running `follower`. Stop the follower if the leader fails to start."""
        try:
            return cls(options, start_leader(), [follower])
        except Exception:
            follower.stop()
            raise

    def wait(
        self, on_poll: Callable[[StreamingQuery], None] = lambda query: None
    ) -> None:
        """Block until the job drains, is stopped or fails, then stop all its queries.

        `on_poll` is called with the leader query every few seconds and once more at the end.
        """
        feed = self.options.feed
        next_poll = time.monotonic() + POLL_SECONDS
        try:
            while not self.leader.awaitTermination(
                _DRAIN_POLL_SECONDS if self.options.drain else POLL_SECONDS
            ):
                if is_poll_due := time.monotonic() >= next_poll:
                    next_poll = time.monotonic() + POLL_SECONDS
                    on_poll(self.leader)
                    for follower in self.followers:
                        if error := follower.exception():
                            raise error
                has_caught_up = (
                    not feed.offer() if feed else is_poll_due and self._is_idle()
                )
                if self.options.drain and has_caught_up:
                    self.leader.processAllAvailable()
                    break
            if self.options.drain:
                for follower in self.followers:
                    follower.processAllAvailable()
        finally:
            self.stop()
            on_poll(self.leader)

    def stop(self) -> None:
        """Stop all queries. The job can be restarted from its checkpoint."""
        for query in (self.leader, *self.followers):
            query.stop()

    def _is_idle(self) -> bool:
        status = self.leader.status
        return not (status["isDataAvailable"] or status["isTriggerActive"])


class LiveJob(Protocol):
    """Interface for a job that continuously updates a table from a stream of raw lines."""

    def start(self, lines: DataFrame, options: StreamOptions) -> RunningJob:
        """Start the job, or resume it from its checkpoint."""

    def read(self) -> DataFrame:
        """Return the latest published version of the table."""
