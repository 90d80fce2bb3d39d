"""Queries that replay an entire archived feed through a streaming job and return its final tables."""

import logging
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import epoch_micros
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.marts import TRANSACTIONS_TABLE
from tillroll.plans.inputs import STORED_TABLES, invoice_lines, stored, topic_messages
from tillroll.schemas import LINE_KEY
from tillroll.session import allocate_work_folder
from tillroll.sources.tables import BatchTable
from tillroll.sources.topics import DEFAULT_BATCH_LIMIT, Subscription
from tillroll.sources.warehouse import FolderWarehouse
from tillroll.streaming import live
from tillroll.streaming.alerts import ReturnAlerts
from tillroll.streaming.enrichment import EnrichedSales
from tillroll.streaming.funnel import DailyFunnel
from tillroll.streaming.invoices import InvoiceSessions
from tillroll.streaming.progress import ProgressLog
from tillroll.streaming.replay import Replay, start_copy
from tillroll.streaming.resends import start_deduplication
from tillroll.streaming.runtime import LiveJob

log = logging.getLogger(__name__)


def _create_replay(
    archive: DataFrame, position: Column, batch_limit: int | None = None
) -> Replay:
    return Replay(
        [archive],
        position,
        allocate_work_folder(archive.sparkSession, "replay"),
        batch_limit,
    )


def _create_message_replay(spark: SparkSession, data_dir: str) -> Replay:
    return _create_replay(topic_messages(spark, data_dir), F.col("msg_offset"))


def _create_warehouse(spark: SparkSession) -> FolderWarehouse:
    return FolderWarehouse(spark, allocate_work_folder(spark, "warehouse"))


def _run_live_job(job: LiveJob, replay: Replay) -> DataFrame:
    job.start(replay.stream(), replay.options).wait()
    return cast_decimals_to_double(job.read())


def stream_limited_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the backlog in micro-batches of 1,000 messages (or 10%, if larger) and return each message's batch ID."""
    messages = topic_messages(spark, data_dir)
    replay = _create_replay(
        messages,
        F.col("msg_offset"),
        max(DEFAULT_BATCH_LIMIT, math.ceil(messages.count() / 10)),
    )
    sink = BatchTable(spark, allocate_work_folder(spark, "delivered"))
    start_copy(replay.stream(), sink, replay.options).wait()
    return sink.read().select(
        "msg_offset",
        "msg_time",
        F.octet_length("msg_key").alias("key_bytes"),
        F.octet_length("msg_value").alias("value_bytes"),
        "batch_id",
    )


def stream_bounded_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines resent within 24 hours and return each key's first arrival time and output row count."""
    replay = _create_replay(invoice_lines(spark, data_dir), epoch_micros("received_at"))
    sink = BatchTable(spark, allocate_work_folder(spark, "passed"))
    start_deduplication(replay.stream(), sink, replay.options).wait()
    metrics = F.min("received_at").alias("first_received_at"), F.count("*").alias(
        "passed_count"
    )
    return sink.read().groupBy(LINE_KEY).agg(*metrics)


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, units and revenue per hourly event-time window and country, excluding late sales."""
    replay = _create_replay(
        invoice_lines(spark, data_dir).drop("description", "customer_id"),
        F.col("line_id"),
    )
    return _run_live_job(
        live.HourlyWindows(spark, allocate_work_folder(spark, "windows")), replay
    )


def stream_invoice_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize lines into invoices, closing each session after 30 minutes of inactivity."""
    sessions = InvoiceSessions(spark, allocate_work_folder(spark, "sessions"))
    sessions.replay(
        invoice_lines(spark, data_dir), allocate_work_folder(spark, "replay")
    )
    return sessions.closed()


def stream_return_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag returns that exceed the quantity of the product the customer bought in the preceding 30 days."""
    replay = _create_replay(
        invoice_lines(spark, data_dir).drop("description", "invoice_date", "country"),
        F.col("line_id"),
    )
    return _run_live_job(
        ReturnAlerts(spark, allocate_work_folder(spark, "return-alerts")), replay
    )
