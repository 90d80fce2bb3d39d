"""Progress metrics for the streaming load, stored as one row per micro-batch."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType, LongType

from tillroll.schemas import build_schema
from tillroll.sources.tables import BatchTable
from tillroll.sources.topics import Subscription
from tillroll.streaming.load import INPUT_METRICS, WarehouseLoad
from tillroll.streaming.runtime import StreamOptions

PROGRESS_ENTRY_SCHEMA = build_schema(
    micro_batch=LongType(),
    rows_read=LongType(),
    rows_written=LongType(),
    skipped_empty=BooleanType(),
    duration_ms=LongType(),
    backlog=LongType(),
    remembered_keys=LongType(),
)


class ProgressLog:
    """Records the rows read, rows written, duration and remaining backlog of each micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = BatchTable(spark, path)
        self._table.create(PROGRESS_ENTRY_SCHEMA)
        self._unlogged: dict[int, int] = {}

    def run(
        self, load: WarehouseLoad, source: Subscription, options: StreamOptions
    ) -> None:
        """Run `load` on `source` until it terminates, logging progress every few seconds."""
        job = load.start(
            source.messages, options.fed_by(source.feed), self._unlogged.__setitem__
        )
        job.wait(lambda query: self._record(query, source))

    def read(self) -> DataFrame:
        """Return all progress entries logged so far."""
        return (
            self._table.read()
            .drop("batch_id")
            .withColumnRenamed("micro_batch", "batch_id")
        )

    def _record(self, query: StreamingQuery, source: Subscription) -> None:
        reports = (json.loads(progress.json) for progress in query.recentProgress)
        # Idle queries also report progress, using the ID of the next batch, so skip those reports.
        entries = [
            self._entry(report, source)
            for report in reports
            if "addBatch" in report["durationMs"]
            and report["batchId"] in self._unlogged
        ]
        if entries:
            rows = F.inline(
                F.from_json(
                    F.lit(json.dumps(entries)), ArrayType(PROGRESS_ENTRY_SCHEMA)
                )
            )
            self._table.append(self.spark.range(1, numPartitions=1).select(rows))

    def _entry(self, report: dict, source: Subscription) -> dict:
        rows_written = self._unlogged.pop(report["batchId"])
        metrics = report.get("observedMetrics", {}).get(INPUT_METRICS, {})
        rows_read = metrics.get("count", 0)
        return {
            "micro_batch": report["batchId"],
            "rows_read": rows_read,
            "rows_written": rows_written,
            "skipped_empty": rows_written == 0,
            "duration_ms": report["durationMs"]["triggerExecution"],
            "backlog": (
                source.backlog(report["sources"][0], rows_read, metrics["last_offset"])
                if rows_read
                else None
            ),
            "remembered_keys": sum(
                state["numRowsTotal"] for state in report["stateOperators"]
            ),
        }
