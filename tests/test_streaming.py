"""Tests for streaming jobs across batch boundaries, restarts and failures. All messages are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, connect_duckdb
from tests.samples import (
    START,
    make_df,
    make_raw_line,
    make_received_lines,
    make_messages,
)
from tillroll.operators import marts
from tillroll.plans.streams import queries
from tillroll.session import allocate_work_folder
from tillroll.sources.feeds import Feed
from tillroll.sources.tables import BatchTable
from tillroll.sources.warehouse import FolderWarehouse
from tillroll.streaming import live
from tillroll.streaming.alerts import ReturnAlerts
from tillroll.streaming.invoices import InvoiceSessions
from tillroll.streaming.replay import StreamSizing
from tillroll.streaming.resends import start_deduplication
from tillroll.streaming.runtime import StreamOptions

BATCHES = [
    [
        make_raw_line("1", "A", "1"),
        make_raw_line("1", "A", "9"),
        make_raw_line("2", "A", "-5"),
        b"not json",
    ],
    [make_raw_line("1", "A", "8"), make_raw_line("C3", "A")],
    [make_raw_line("2", "A", "5"), make_raw_line("4", "A", "2", country=None)],
    [make_raw_line("4", "A", "7"), make_raw_line("5", "A", "3", customer_id="")],
]
EXPECTED_SALES = [("1", 1), ("4", 2), ("5", 3)]


class MicroBatchSource:
    """Test streaming source with the schema of `table`. Each `deliver` call adds one micro-batch."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.deliveries = {}

    def deliver(self, rows):
        self.deliveries[len(self.deliveries)] = make_df(self.spark, self.table, rows)

    def open(self, checkpoint="checkpoint", trigger_interval=None):
        """Return the streaming DataFrame and options needed to start or restart a job."""
        schema = make_df(self.spark, self.table, []).schema
        path = f"{self.folder}/{checkpoint}"
        feed = Feed(
            self.spark,
            f"{path}/feed",
            schema,
            self.deliveries.get,
            F.col(schema.names[0]),
            100,
        )
        return feed.stream(), StreamOptions(
            path, trigger_interval, drain=True, state_partitions=2, feed=feed
        )


@pytest.fixture
def topic(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, "topic_messages")


@pytest.fixture
def feed(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, "invoice_lines")


@pytest.fixture
def warehouse(spark, tmp_path):
    return FolderWarehouse(spark, tmp_path / "warehouse")


def send_batches(topic, batch_ids=range(len(BATCHES))):
    """Send the selected `BATCHES` to the topic."""
    for batch_id in batch_ids:
        topic.deliver(make_messages(BATCHES[batch_id], first_offset=10 * batch_id))
    return topic


def send_lines(feed, *lines):
    """Send invoice lines to the feed as one micro-batch."""
    feed.deliver(make_received_lines(lines, first_id=100 * len(feed.deliveries)))
    return feed


def received_after(**timedelta_kwargs):
    return {"received_at": START + timedelta(**timedelta_kwargs)}


def read_sales(warehouse):
    return warehouse.read(marts.TRANSACTIONS_TABLE).select("invoice_no", "quantity")


def test_live_totals_resume_from_checkpoint(spark, feed, tmp_path):
    runs = [
        (
            [make_raw_line("1", "A"), make_raw_line("1", "B", country="Peru")],
            (Decimal(5), 2, 1, "Peru"),
        ),
        (
            [
                make_raw_line("1", "A", "9"),
                make_raw_line("1", "C"),
                make_raw_line("2", "A", country=None),
            ],
            (Decimal(10), 4, 2, None),
        ),
    ]
    for lines, expected in runs:
        totals = live.CustomerTotals(spark, tmp_path / "live")
        totals.start(*send_lines(feed, *lines).open()).wait()
        assert_rows_equal(
            totals.read().drop("customer_id", "first_purchase", "last_purchase"),
            [expected],
        )


def test_late_sale_updates_best_seller_ranking(spark, feed, tmp_path):
    runs = [
        ([make_raw_line("1", "A", "3"), make_raw_line("1", "B", "2")], "A"),
        ([make_raw_line("2", "B", "2")], "B"),
    ]
    for lines, top_product in runs:
        best_sellers = live.WeeklyBestSellers(spark, tmp_path / "live", places=1)
        best_sellers.start(*send_lines(feed, *lines).open()).wait()
        assert_rows_equal(
            best_sellers.read().select("stock_code", "rank_no"), [(top_product, 1)]
        )


def test_far_future_date_is_quarantined_without_closing_windows(spark, feed, tmp_path):
    windows = live.HourlyWindows(spark, tmp_path / "live")
    runs = [
        [
            make_raw_line("1", "A"),
            make_raw_line("2", "A", invoice_date="1/1/2099 0:00"),
            make_raw_line("3", "A", invoice_date=""),
        ],
        [
            make_raw_line("4", "A", **received_after(hours=24, minutes=5)),
            make_raw_line("5", "A", **received_after(hours=24, minutes=6)),
        ],
    ]
    for lines in runs:
        windows.start(*send_lines(feed, *lines).open()).wait()
    assert_rows_equal(windows.read(), [(START, "France", 2, 2, Decimal(5))])
    quarantined_df = windows.set_aside.read().select("invoice_no", "reason")
    assert_rows_equal(quarantined_df, [("2", "early"), ("3", "undated"), ("5", "late")])


def test_windows_keep_on_time_sales_with_pre_epoch_or_decreasing_timestamps(
    spark, feed, tmp_path
):
    hours = [
        datetime(9999, 1, 1),
        START,
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23),
    ]
    windows = live.HourlyWindows(spark, tmp_path / "live")
    for hour in hours:
        send_lines(
            feed,
            make_raw_line(
                str(hour), "A", invoice_date=f"{hour:%m/%d/%Y %H}:05", received_at=hour
            ),
        )
    windows.start(*feed.open()).wait()
    assert_rows_equal(
        windows.read().select("window_start", "line_count"),
        [(hour, 1) for hour in hours],
    )


def test_session_survives_restart_and_is_appended_after_inactivity(
    spark, feed, tmp_path
):
    sessions = InvoiceSessions(spark, tmp_path / "sessions")
    send_lines(
        feed,
        make_raw_line("1", "A", **received_after(minutes=0)),
        make_raw_line("2", "A", **received_after(minutes=30)),
    )
    sessions.start(*feed.open()).wait()
    assert_rows_equal(
        sessions.read().select("invoice_no", "line_count", "product_count"),
        [("1", 1, None), ("2", 1, None)],
    )
    send_lines(
        feed,
        make_raw_line("1", "A", **received_after(minutes=30)),
        make_raw_line("1", None, **received_after(minutes=31)),
    )
    send_lines(feed, make_raw_line("1", "B", **received_after(minutes=92)))
    job = sessions.start(
        *send_lines(feed, make_raw_line("1", "C", **received_after(minutes=93))).open()
    )
    job.wait()
    assert_rows_equal(
        sessions.closed().select("invoice_no", "line_count", "product_count"),
        [("1", 3, 1), ("2", 1, 1)],
    )
    assert job.leader.lastProgress.stateOperators[0].numRowsTotal == 1


def test_closed_sessions_are_purged_from_state_store_files(spark, feed, tmp_path):
    send_lines(
        feed,
        *(
            make_raw_line(f"invoice {i}", "A", **received_after(minutes=0))
            for i in range(100)
        ),
    )
    for minutes in (120, 121, 122):
        send_lines(feed, make_raw_line("last", "A", **received_after(minutes=minutes)))
    sessions = InvoiceSessions(spark, tmp_path / "sessions")
    job = sessions.start(*feed.open())
    job.wait()
    sst_sizes = [
        progress.stateOperators[0].customMetrics["rocksdbSstFileSize"]
        for progress in job.leader.recentProgress
    ]
    assert sessions.closed().count() == 100
    assert 0 < sst_sizes[-1] < sst_sizes[0] / 2


@pytest.mark.parametrize(
    ("memory", "bought"), [(timedelta(days=45), 5), (timedelta(milliseconds=1), 0)]
)
def test_return_alerts_count_sales_across_restarts_until_state_expires(
    spark, feed, tmp_path, memory, bought
):
    runs = [
        [make_raw_line("1", "A", "2"), make_raw_line("2", "A", "3")],
        [make_raw_line("3", "B")],
        [make_raw_line("4", "B")],
        [make_raw_line("C5", "A", "-6")],
    ]
    for lines in runs:
        alerts = ReturnAlerts(spark, tmp_path / "alerts", memory=memory)
        alerts.start(*send_lines(feed, *lines).open()).wait()
    assert_rows_equal(
        alerts.read().select("units_returned", "units_bought"), [(6, bought)]
    )


def test_return_alerts_do_not_leak_scratch_files_across_batches(spark, feed, tmp_path):
    for i in range(20):
        send_lines(
            feed, make_raw_line(str(i), "A", "1"), make_raw_line(f"C{i}", "A", "-99")
        )
    work_dir = Path(allocate_work_folder(spark, "none")).parent
    paths_before = set(work_dir.glob("*"))
    alerts = ReturnAlerts(spark, tmp_path / "alerts")
    alerts.start(*feed.open()).wait()
    assert set(work_dir.glob("*")) == paths_before
    assert_rows_equal(alerts.read().select("units_bought"), zip(range(1, 21)))


def test_deduplication_keeps_lines_received_at_or_before_epoch(spark, feed, tmp_path):
    sink = BatchTable(spark, tmp_path / "passed")
    timestamps = [datetime(year, 1, 1) for year in (1, 1969, 1970)]
    stream_df, options = send_lines(
        feed, *(make_raw_line(str(ts), "A", received_at=ts) for ts in timestamps)
    ).open()
    start_deduplication(stream_df, sink, options).wait()
    assert_rows_equal(sink.read().select("received_at"), zip(timestamps))


def test_duplicates_are_dropped_until_keys_expire_after_one_day(spark, feed, tmp_path):
    sink = BatchTable(spark, tmp_path / "passed")
    send_lines(
        feed, *[make_raw_line("1", "A", **received_after(seconds=n)) for n in range(70)]
    )
    send_lines(
        feed,
        make_raw_line("1", "A", **received_after(hours=23)),
        make_raw_line(None, "A", **received_after(hours=23)),
    )
    for day in (5, 6):
        send_lines(feed, make_raw_line(str(day), "A", **received_after(days=day)))
    stream_df, options = send_lines(
        feed, make_raw_line("1", "A", **received_after(days=7))
    ).open()
    start_deduplication(stream_df, sink, options).wait()
    expected = [
        ("1", START),
        *((key, START + timedelta(days=day)) for key, day in zip("561", (5, 6, 7))),
    ]
    assert_rows_equal(sink.read().select("invoice_no", "received_at"), expected)


def test_bounded_deduplication_of_archive(spark, small_data):
    key_stats_sql = """
        SELECT invoice_no, stock_code, min(received_at), max(received_at), count(*) FROM invoice_lines
        WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL"""
    rows_by_key = {
        row[:2]: row
        for row in queries.stream_bounded_dedup(spark, small_data).collect()
    }
    for *key, earliest, latest, line_count in (
        connect_duckdb(small_data).sql(key_stats_sql).fetchall()
    ):
        row = rows_by_key.pop(tuple(key))
        assert row.first_received_at == earliest
        assert 1 <= row.passed_count <= min(line_count, 1 + (latest - earliest).days)
    assert not rows_by_key


def test_replay_preserves_order_and_respects_batch_limit(spark, medium_data):
    replayed_rows = (
        queries.stream_limited_replay(spark, medium_data)
        .orderBy("msg_offset")
        .collect()
    )
    expected_sql = "SELECT msg_offset, msg_time, octet_length(msg_key), octet_length(msg_value) FROM topic_messages"
    assert_rows_equal(
        [row[:-1] for row in replayed_rows],
        connect_duckdb(medium_data).sql(expected_sql).fetchall(),
    )
    batch_ids = [row.batch_id for row in replayed_rows]
    assert batch_ids == sorted(batch_ids)
    assert max(Counter(batch_ids).values()) <= 1000


def test_state_partitions_scale_with_archive_size(spark):
    small_options, large_options = (
        StreamSizing(spark, row_count).options("checkpoint")
        for row_count in (10**6, 10**11)
    )
    assert (
        small_options.state_partitions == spark.sparkContext.defaultParallelism
        and large_options.state_partitions > 1000
    )
