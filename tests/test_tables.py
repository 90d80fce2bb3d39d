"""Tests for Parquet tables and file-based sources, focusing on write atomicity and idempotency."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.samples import make_df, make_raw_line, make_messages
from tillroll.sources import topics
from tillroll.sources.tables import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    SchemaMismatch,
    SnapshotTable,
)

KEY_AMOUNT_SCHEMA = "key STRING, amount INT"


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, tmp_path)
    for batch_id in (0, 1, 1):
        table.append(make_df(spark, KEY_AMOUNT_SCHEMA, [("a", batch_id)]), batch_id)
    assert_rows_equal(BatchTable(spark, tmp_path).read(), [("a", 0, 0), ("a", 1, 1)])


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = BatchTable(spark, tmp_path)
    df = spark.range(100, numPartitions=4)
    with pytest.raises(PySparkException):
        table.append(df.filter(F.assert_true(F.col("id") < 99).isNull()), 0)
    assert table.read().isEmpty()
    table.append(df, 0)
    assert table.read().count() == 100


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = BatchTable(spark, tmp_path)
    table.append(make_df(spark, KEY_AMOUNT_SCHEMA, []))
    with pytest.raises(SchemaMismatch, match="amount int"):
        table.append(make_df(spark, "key STRING, amount BIGINT", []))


def test_snapshot_only_expires_versions_written_by_same_instance(spark, tmp_path):
    SnapshotTable(spark, tmp_path).replace(
        make_df(spark, KEY_AMOUNT_SCHEMA, [("earlier run", 0)])
    )
    table = SnapshotTable(spark, tmp_path)
    table.KEPT_VERSIONS = 2
    for amount in (1, 2, 3):
        table.replace(make_df(spark, KEY_AMOUNT_SCHEMA, [("a", amount)]))
    assert table.numbers() == [0, 2, 3]
    assert_rows_equal(table.read(), [("a", 3)])
    assert_rows_equal(table.read(before=3), [("a", 2)])
    assert table.read(before=0).isEmpty()


def test_upserts_give_same_rows_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], compact_after=3)
    expected = {"a": 0, None: 0}
    table.seed(make_df(spark, KEY_AMOUNT_SCHEMA, expected.items()))
    for changes in ({"a": 1}, {"a": 2, "b": 2}, {None: 3}, {None: 4, "c": 4}):
        table.upsert(make_df(spark, KEY_AMOUNT_SCHEMA, changes.items()))
        expected |= changes
        assert_rows_equal(table.read(), expected.items())


def test_only_partitions_present_in_input_are_overwritten(spark, tmp_path):
    schema, (may, june) = "amount INT, month DATE", (date(2025, 5, 1), date(2025, 6, 1))
    table = PartitionedTable(spark, tmp_path, "month")
    table.replace_partitions(make_df(spark, schema, [(1, may), (2, june), (3, None)]))
    table.replace_partitions(make_df(spark, schema, [(4, june), (5, None)]))
    assert_rows_equal(table.read(), [(1, may, 0), (4, june, 1), (5, None, 1)])


def test_folder_topic_offsets_increase_across_publishes(spark, tmp_path):
    topic = topics.FolderTopic(spark, tmp_path)
    for invoice_numbers in (range(5), [], range(5, 8)):
        messages_df = make_df(
            spark,
            "topic_messages",
            make_messages(make_raw_line(str(n), "A") for n in invoice_numbers),
        )
        assert topic.publish(
            messages_df.withColumnRenamed("msg_offset", "place"), ["place"]
        ) == len(invoice_numbers)
    stored_rows = topic.read().orderBy("msg_offset").collect()
    assert [row.msg_key for row in stored_rows] == [b"%d" % n for n in range(8)]
    source = topic.subscribe(f"{tmp_path}/_checkpoint", batch_limit=2)
    assert [
        source.backlog({}, 2, stored_rows[last_index].msg_offset)
        for last_index in (1, 3)
    ] == [6, 4]


def test_kafka_records_are_partitioned_by_key_and_ordered(spark):
    messages_df = spark.range(300).selectExpr(
        "-id AS place",
        "binary(nullif(string(id % 7), '0')) AS msg_key",
        "binary(string(id)) AS msg_value",
    )
    records = (
        topics.to_kafka_records(messages_df, ["place"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    for key in (b"1", b"6"):
        key_records = [record for record in records if record.key == key]
        assert len({record.task for record in key_records}) == 1
        assert [int(record.value) for record in key_records] == list(
            range(int(key), 300, 7)
        )[::-1]
    assert len(records) == 300


def test_kafka_source_options_columns_and_backlog(spark):
    topic = topics.KafkaTopic(spark, "broker.invalid:9092", "lines")
    assert topic.read_options(500).items() >= {
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", "500"),
    }
    progress = {
        "latestOffset": {"lines": {"0": 10, "1": 4}},
        "endOffset": {"lines": {"0": 7}},
    }
    assert topic.backlog(progress) == 7
    noon = datetime(2025, 7, 1, 12)
    schema = "offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
    records_df = make_df(spark, schema, [(3, noon.replace(tzinfo=UTC), b"k", b"v")])
    assert_rows_equal(topics.from_kafka_records(records_df), [(3, noon, b"k", b"v")])
    assert (
        topics.from_kafka_records(
            records_df.withColumn("partition", F.lit(0)), in_one_order=True
        ).first()[0]
        == 3
    )
    with pytest.raises(PySparkException, match="single partition"):
        topics.from_kafka_records(
            records_df.withColumn("partition", F.lit(1)), in_one_order=True
        ).collect()
