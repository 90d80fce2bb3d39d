"""Ordered message sources: Kafka topics and a Parquet-backed substitute."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import to_utc_ntz, utc_now
from tillroll.schemas import MESSAGE_SCHEMA
from tillroll.sources.feeds import Feed
from tillroll.sources.tables import BatchTable

DEFAULT_BATCH_LIMIT = 1000


class Subscription(NamedTuple):
    """A `messages` stream for one query. If `feed` is set, it must be passed in the query's options.

    `backlog` returns the number of unread messages after a batch, given the source's section of the
    batch's progress report, the number of messages read and the last offset read.
    """

    messages: DataFrame
    backlog: Callable[[Mapping, int, int], int | None]
    feed: Feed | None = None

    @classmethod
    def to_feed(cls, feed: Feed) -> "Subscription":
        """Create a subscription that reads from `feed`."""
        return cls(
            feed.stream(),
            lambda progress, rows_read, last_offset: feed.backlog(
                rows_read, last_offset
            ),
            feed,
        )


class Topic(Protocol):
    """Interface for publishing and subscribing to a message topic."""

    def publish(self, messages: DataFrame, order_by: Sequence[str]) -> int:
        """Publish `msg_key` and `msg_value`, sorted by `order_by` within each key, and return the count."""

    def subscribe(
        self, checkpoint: str, batch_limit: int, in_one_order: bool = False
    ) -> Subscription:
        """Subscribe from the earliest offset, reading at most `batch_limit` messages per micro-batch.

        Jobs that compare offsets across keys must set `in_one_order` to require a total ordering.
        """


class FolderTopic(BatchTable):
    """A `Topic` backed by a Parquet table. Its schema may include extra per-message columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = MESSAGE_SCHEMA
    ):
        super().__init__(spark, path)
        self.create(schema)

    def publish(self, messages: DataFrame, order_by: Sequence[str]) -> int:
        count = messages.count()
        if count:
            metadata = {
                "msg_offset": F.monotonically_increasing_id() + self._next_offset(),
                "msg_time": utc_now(),
            }
            self.append(
                messages.orderBy(*order_by)
                .withColumns(metadata)
                .select(self.schema.names)
            )
        return count

    def subscribe(
        self, checkpoint: str, batch_limit: int, in_one_order: bool = False
    ) -> Subscription:
        feed = Feed(
            self.spark,
            f"{checkpoint}/feed",
            self.schema,
            self.batch,
            F.col("msg_offset"),
            batch_limit,
        )
        return Subscription.to_feed(feed)

    def _next_offset(self) -> int:
        latest_batch = self.batch(self.last_number())
        return (
            0
            if latest_batch is None
            else latest_batch.agg(F.max("msg_offset")).first()[0] + 1
        )


class KafkaTopic:
    """A `Topic` backed by Kafka. Requires the spark-sql-kafka package.

    Offsets are only ordered within a partition. That is enough to identify the first copy of a line,
    because messages are keyed by invoice number and each key maps to a single partition.
    """

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self.spark = spark
        self.servers = servers
        self.name = name

    def publish(self, messages: DataFrame, order_by: Sequence[str]) -> int:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka_records(messages, order_by).write.format("kafka").options(
            **options
        ).save()
        return messages.count()

    def read_options(self, batch_limit: int) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(batch_limit),
        }

    def subscribe(
        self, checkpoint: str, batch_limit: int, in_one_order: bool = False
    ) -> Subscription:
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.read_options(batch_limit))
            .load()
        )
        return Subscription(
            from_kafka_records(records, in_one_order),
            lambda progress, *_: self.backlog(progress),
        )

    def backlog(self, source_progress: Mapping) -> int | None:
        """Return the consumer lag after a micro-batch, or None if the source did not report its offsets."""
        latest_offsets, end_offsets = (
            (source_progress.get(offset_field) or {}).get(self.name)
            for offset_field in ("latestOffset", "endOffset")
        )
        if latest_offsets is None or end_offsets is None:
            return None
        return sum(
            offset - end_offsets.get(partition, 0)
            for partition, offset in latest_offsets.items()
        )


def to_kafka_records(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key and sorted. Null keys are spread across tasks."""
    partition_key = F.when(F.col("msg_key").isNull(), F.xxhash64(*order_by)).otherwise(
        F.xxhash64("msg_key")
    )
    sorted_messages = messages.repartition(partition_key).sortWithinPartitions(
        *order_by
    )
    return sorted_messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def from_kafka_records(records: DataFrame, in_one_order: bool = False) -> DataFrame:
    """Convert Kafka records to messages. With `in_one_order`, fail on any record outside partition 0."""
    offset = F.col("offset")
    if in_one_order:
        error = F.raise_error(
            "This job compares the offsets of different invoices and needs a single partition."
        )
        offset = F.when(F.col("partition") == 0, offset).otherwise(error)
    return records.select(
        offset.alias("msg_offset"),
        to_utc_ntz("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
