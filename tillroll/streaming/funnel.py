"""Daily message counts, broken down by the cleaning rule that filters them out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tillroll.operators.cleaning import (
    HAS_KEY,
    HAS_POSITIVE_NUMBERS,
    IS_RETURN,
    NUMERIC_FIELDS,
    cast_fields,
)
from tillroll.schemas import LINE_KEY, build_schema
from tillroll.sources.tables import SnapshotTable
from tillroll.streaming.arrivals import earliest_lines
from tillroll.streaming.runtime import RunningJob, StreamOptions, start_counted_query

_FIRST_LINE_OUTCOMES = ("bad_numbers", "missing_keys", "returned", "kept")
_RUNNING_TOTAL_COLUMNS = ("received", "undecodable")
_COUNT_COLUMNS = (*_RUNNING_TOTAL_COLUMNS, "duplicates", *_FIRST_LINE_OUTCOMES)
_OUTCOME_EXPR = f"""CASE
    WHEN NOT {HAS_POSITIVE_NUMBERS} THEN 'bad_numbers'
    WHEN NOT ({HAS_KEY}) THEN 'missing_keys'
    WHEN {IS_RETURN} THEN 'returned'
    ELSE 'kept'
END"""


class DailyFunnel:
    """Publishes daily message counts by cleaning outcome after every batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path)
        self._table.create(
            build_schema(
                msg_date=DateType(), **dict.fromkeys(_COUNT_COLUMNS, LongType())
            )
        )

    def start(self, lines: DataFrame, options: StreamOptions) -> RunningJob:
        """Start the job on a stream of lines with a `status` column, as produced by `messages.as_lines`."""
        classified = cast_fields(lines, NUMERIC_FIELDS).selectExpr(
            f"struct({', '.join(LINE_KEY)}) AS key",
            "line_id",
            "status = 'ok' AS decodes",
            "to_date(received_at) AS msg_date",
            f"{_OUTCOME_EXPR} AS fate",
        )
        # Group each message by day and, if it is decodable, also by key. A single aggregation handles
        # both groupings, so the source is read and decoded only once.
        exploded = classified.withColumn(
            "key", F.expr("explode(IF(decodes, array(NULL, key), array(NULL)))")
        )
        aggregates = earliest_lines(
            exploded.withColumn("day", F.expr("IF(key IS NULL, msg_date, NULL)")),
            ["day", "key"],
            F.expr("count_if(key IS NULL) AS received"),
            F.expr("count_if(NOT decodes) AS undecodable"),
        )
        entries = aggregates.filter("key IS NULL OR is_new").selectExpr(
            "first_line.msg_date",
            *_RUNNING_TOTAL_COLUMNS,
            *(
                f"int(key IS NOT NULL AND first_line.fate = '{outcome}') AS {outcome}"
                for outcome in _FIRST_LINE_OUTCOMES
            ),
        )
        return RunningJob(
            options, start_counted_query(entries, self._add, options, _aggregate_by_day)
        )

    def read(self) -> DataFrame:
        """Return the latest published counts. Each day's six outcome counts sum to `received`."""
        return self._table.read()

    def _add(self, counts: DataFrame, batch_id: int, day_count: int) -> None:
        counts = _aggregate_by_day(
            counts.unionByName(self._table.read(before=batch_id).drop("duplicates"))
        )
        duplicates = F.expr(
            " - ".join([*_RUNNING_TOTAL_COLUMNS, *_FIRST_LINE_OUTCOMES])
        )
        self._table.replace(
            counts.withColumn("duplicates", duplicates).select(
                "msg_date", *_COUNT_COLUMNS
            ),
            batch_id,
        )


def _aggregate_by_day(entries: DataFrame) -> DataFrame:
    return entries.groupBy("msg_date").agg(
        *(F.max(name).alias(name) for name in _RUNNING_TOTAL_COLUMNS),
        *(F.sum(name).alias(name) for name in _FIRST_LINE_OUTCOMES),
    )
