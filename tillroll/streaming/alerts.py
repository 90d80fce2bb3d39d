"""Alerts for returns that exceed the quantity a customer recently bought."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import format_interval, epoch_micros
from tillroll.operators.cleaning import (
    HAS_KEY,
    IS_KNOWN_CUSTOMER,
    NUMERIC_FIELDS,
    to_movements,
    cast_fields,
)
from tillroll.operators.returns import (
    EXCESS_RETURN_SCHEMA,
    PURCHASE_KEY,
    find_excess_returns,
)
from tillroll.schemas import LINE_KEY
from tillroll.sources.scratch import Scratch
from tillroll.sources.tables import BatchTable
from tillroll.streaming.arrivals import first_arrivals
from tillroll.streaming.runtime import RunningJob, StreamOptions, start_counted_query


class ReturnAlerts:
    """Checks each return by a known customer against their purchases in the preceding `period`.

    The first query deduplicates lines. The second stores sales in Spark state, keyed by customer,
    product and arrival period, so a return looks up only the relevant state rows. A stream-stream
    join would instead pair every return with each matching sale in a single task. Sales for one
    customer and product are salted across `salts` rows; increase it for hot keys.

    `memory` is the state TTL: a sale is evicted between one and two TTLs after it was processed.
    Eviction uses processing time, because one bad `received_at` could otherwise expire all state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: timedelta = timedelta(days=30),
        memory: timedelta = timedelta(days=45),
        salts: int = 8,
    ):
        self.period = period
        self.memory = memory
        self.salts = salts
        self._movements = BatchTable(spark, f"{path}/movements")
        self._alerts = BatchTable(spark, f"{path}/alerts")
        self._alerts.create(EXCESS_RETURN_SCHEMA)

    def start(self, lines: DataFrame, options: StreamOptions) -> RunningJob:
        """Start the job on a stream of raw lines ordered by `line_id`."""
        candidates = cast_fields(lines.filter(HAS_KEY), NUMERIC_FIELDS).selectExpr(
            *LINE_KEY, "line_id", "received_at", "customer_id", "quantity", "unit_price"
        )
        movements = to_movements(first_arrivals(candidates)).filter(IS_KNOWN_CUSTOMER)
        movements = movements.selectExpr(
            "line_id", "received_at", *PURCHASE_KEY, "is_return", "units"
        )
        self._movements.create(movements.schema)
        follower = start_counted_query(
            self._with_recent_sales(self._movements.stream()),
            self._check,
            options.for_follower(),
        )
        return RunningJob.ahead_of(
            follower,
            lambda: start_counted_query(movements, self._pass_on, options),
            options,
        )

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._alerts.read().drop("batch_id")

    def _pass_on(self, movements: DataFrame, batch_id: int, row_count: int) -> None:
        if row_count:
            self._movements.append(movements, batch_id)

    def _with_recent_sales(self, movements: DataFrame) -> DataFrame:
        """Union each batch's returns with the sales in state that may match them."""

        def explode_state_keys(sale_key_expr: str, lookup_keys_expr: str) -> Column:
            return F.expr(
                f"explode(IF(is_return, {lookup_keys_expr}, array({sale_key_expr})))"
            )

        period_us, ttl_us = (
            duration // timedelta(microseconds=1)
            for duration in (self.period, self.memory)
        )
        keyed_movements = (
            movements.withColumns(
                {"now": F.current_timestamp(), "at": epoch_micros("received_at")}
            )
            .withColumn("since", F.expr(f"at - pmod(at, {period_us})"))
            .withColumn(
                "period",
                explode_state_keys("since", f"array(since - {period_us}, since)"),
            )
            .withColumn(
                "filed_at",
                explode_state_keys(
                    "now", f"array(timestamp_micros(unix_micros(now) - {ttl_us}), now)"
                ),
            )
            .withColumn(
                "salt",
                explode_state_keys(
                    f"pmod(hash(line_id), {self.salts})",
                    f"sequence(0, {self.salts - 1})",
                ),
            )
        )
        candidate_sales = (
            keyed_movements.withWatermark("filed_at", format_interval(self.memory))
            .groupBy(
                *PURCHASE_KEY,
                "period",
                "salt",
                F.window("filed_at", format_interval(self.memory)),
            )
            .agg(
                F.expr(
                    "collect_list(IF(is_return, NULL, struct(line_id, received_at, units, is_return))) AS sales"
                ),
                F.expr("max(IF(is_return, now, NULL)) = max(now) AS is_wanted"),
            )
            .filter("is_wanted")
            .select(*PURCHASE_KEY, F.inline("sales"))
        )
        return movements.filter("is_return").unionByName(candidate_sales)

    def _check(self, movements: DataFrame, batch_id: int, row_count: int) -> None:
        if row_count:
            returns = movements.filter("is_return")
            sales = movements.filter("NOT is_return")
            with Scratch(movements.sparkSession) as scratch:
                self._alerts.append(
                    find_excess_returns(returns, sales, self.period, scratch.table),
                    batch_id,
                )
