"""Deduplication of resent lines in an unbounded stream, using bounded state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import format_interval, epoch_micros, event_time
from tillroll.operators.cleaning import HAS_KEY
from tillroll.schemas import LINE_KEY
from tillroll.sources.tables import BatchTable
from tillroll.streaming.runtime import RunningJob, StreamOptions, start_counted_query

# To limit skew, each key is deduplicated within this many salt buckets first, then across them.
NUM_SALT_BUCKETS = 64


def start_deduplication(
    lines: DataFrame,
    target: BatchTable,
    options: StreamOptions,
    state_ttl: timedelta = timedelta(hours=24),
) -> RunningJob:
    """Append each line to `target`, unless its business key was emitted within the last `state_ttl`.

    Lines must arrive in `received_at` order. A key is evicted from state some time after `state_ttl`
    has elapsed in event time (`received_at`), and may then be emitted again.
    """
    keyed_lines = lines.filter(HAS_KEY)
    salt = F.expr(f"pmod(hash(line_id), {NUM_SALT_BUCKETS}) AS salt")
    new_keys = (
        keyed_lines.select(
            *LINE_KEY, salt, event_time(epoch_micros("received_at")).alias("seen_at")
        )
        .withWatermark("seen_at", format_interval(state_ttl))
        .dropDuplicatesWithinWatermark([*LINE_KEY, "salt"])
        .dropDuplicatesWithinWatermark(LINE_KEY)
        .selectExpr(*LINE_KEY, "true AS is_new")
    )

    def deduplicate_batch(df: DataFrame) -> DataFrame:
        line = F.struct(*keyed_lines.columns)
        sort_key = F.expr("IF(is_new, NULL, struct(received_at, line_id))")
        earliest = df.groupBy(LINE_KEY).agg(
            F.min_by(line, sort_key).alias("line"), F.max("is_new").alias("is_new")
        )
        return earliest.filter("is_new").select("line.*")

    target.create(keyed_lines.schema)
    combined = keyed_lines.unionByName(new_keys, allowMissingColumns=True)
    query = start_counted_query(
        combined,
        lambda df, batch_id, row_count: target.append(df, batch_id),
        options,
        deduplicate_batch,
        "append",
    )
    return RunningJob(options, query)
