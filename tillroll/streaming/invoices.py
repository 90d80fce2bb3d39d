"""Invoice sessionization for a stream of lines with no end-of-invoice marker."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import format_interval, epoch_micros, event_time
from tillroll.session import materialize
from tillroll.sources.folders import Folder
from tillroll.sources.tables import BatchTable
from tillroll.streaming.replay import Replay
from tillroll.streaming.runtime import RunningJob, StreamOptions, start_counted_query


class InvoiceSessions:
    """Closes an invoice's session after an inactivity `gap`, appends it once and evicts its state.

    Each open session is one row of Spark session-window state, including its set of products. Each
    task merges sessions locally before the shuffle, so a large invoice shuffles one row per task.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        self.gap = gap
        self._folder = Folder(spark, path)
        self._closed = BatchTable(spark, f"{path}/closed")

    def start(self, lines: DataFrame, options: StreamOptions) -> RunningJob:
        """Start the job on a stream of lines ordered by `received_at`, allowing up to one `gap` of lateness."""
        return self._start(self._clocked(lines), options)

    def replay(self, archive: DataFrame, path: str) -> None:
        """Replay a complete archive of lines, then close any sessions that are still open."""
        lines = self._clocked(archive)
        flush_offset_us = 3 * self.gap // timedelta(microseconds=1)
        # A sentinel row with no invoice advances the watermark past all sessions; the next batch emits them.
        sentinel = materialize(
            lines.agg((F.zeroifnull(F.max("clock")) + flush_offset_us).alias("clock"))
        )
        sentinel = lines.limit(0).unionByName(sentinel, allowMissingColumns=True)
        replay = Replay([lines.union(sentinel), sentinel], F.col("clock"), path)
        self._start(replay.stream(), replay.options).wait()

    def closed(self) -> DataFrame:
        """Return the closed sessions."""
        return self._closed.read().drop("batch_id")

    def read(self) -> DataFrame:
        """Return closed sessions plus open ones from the checkpoint. Open sessions have a null `product_count`."""
        spark = self._folder.spark
        checkpoint = self._folder.read_text("checkpoint")
        if not Folder(spark, checkpoint).names("commits"):
            return self.closed()
        state = (
            spark.read.format("statestore")
            .load(checkpoint)
            .filter("key.invoice_no IS NOT NULL")
        )
        open_sessions = state.selectExpr(
            "key.invoice_no",
            "value.min AS session_start",
            "value.max AS last_received_at",
            "value.count AS line_count",
        ).join(self.closed(), ["invoice_no", "session_start"], "left_anti")
        return self.closed().unionByName(open_sessions, allowMissingColumns=True)

    @staticmethod
    def _clocked(lines: DataFrame) -> DataFrame:
        event_time_us = epoch_micros("received_at").alias("clock")
        return lines.filter("invoice_no IS NOT NULL").select(
            "invoice_no", "stock_code", "received_at", event_time_us
        )

    def _start(self, lines: DataFrame, options: StreamOptions) -> RunningJob:
        sessions = (
            lines.withColumn("seen_at", event_time(F.col("clock")))
            .withWatermark("seen_at", format_interval(self.gap))
            .groupBy(
                "invoice_no", F.session_window("seen_at", format_interval(self.gap))
            )
            .agg(
                F.min("received_at").alias("session_start"),
                F.max("received_at").alias("last_received_at"),
                F.count("*").alias("line_count"),
                F.size(F.collect_set("stock_code")).cast("long").alias("product_count"),
            )
            .drop("session_window")
        )
        self._closed.create(sessions.schema)
        self._folder.remember("checkpoint", options.checkpoint)

        def write_batch(
            closed_sessions: DataFrame, batch_id: int, session_count: int
        ) -> None:
            if session_count:
                self._closed.append(closed_sessions, batch_id)

        # Invoices are looked up by prefix scan. Without compaction, scans must skip closed sessions' tombstones.
        options = replace(options, compact_state=True)
        return RunningJob(
            options,
            start_counted_query(sessions, write_batch, options, output_mode="append"),
        )
