"""Running aggregates over the whole stream, as opposed to per-batch results.

Each job runs two queries. The first cleans lines into a sales table. The second streams that table
into a stateful aggregation, so the cost of a batch depends on its size, not on the accumulated history.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import hour_start, week_start
from tillroll.functions.money import mean
from tillroll.functions.sketches import estimate_distinct_count
from tillroll.operators.cleaning import IS_KNOWN_CUSTOMER
from tillroll.operators.products import get_best_sellers
from tillroll.schemas import LINE_KEY, create_empty_df
from tillroll.session import run_concurrently
from tillroll.sources.tables import BatchTable, KeyedTable, SnapshotTable
from tillroll.streaming.arrivals import clean_stream
from tillroll.streaming.runtime import RunningJob, StreamOptions, start_counted_query


class LiveAggregation(ABC):
    """A streaming aggregation of cleaned sales, published to `table` after every batch."""

    # Sales columns required by the aggregation.
    inputs: Sequence[str]
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, table: KeyedTable | SnapshotTable
    ):
        self.table = table
        self._sales = BatchTable(spark, f"{path}/sales")

    def start(self, lines: DataFrame, options: StreamOptions) -> RunningJob:
        """Start the job on a stream of raw lines ordered by `line_id`."""
        sales = clean_stream(lines, self.inputs)
        self._sales.create(sales.schema)
        aggregates = self._aggregate(self._sales.stream())
        self._create_tables(create_empty_df(lines.sparkSession, aggregates.schema))
        follower = start_counted_query(
            aggregates,
            lambda batch_df, batch_id, row_count: self._publish(batch_df, batch_id),
            options.for_follower(),
            output_mode=self.output_mode,
        )
        return RunningJob.ahead_of(
            follower,
            lambda: start_counted_query(sales, self._keep_sales, options),
            options,
        )

    def read(self) -> DataFrame:
        """Return the latest published aggregates."""
        return self.table.read()

    def _create_tables(self, empty_aggregates: DataFrame) -> None:
        self.table.create(empty_aggregates.schema)

    def _keep_sales(self, sales: DataFrame, batch_id: int, sale_count: int) -> None:
        if sale_count:
            self._sales.append(sales, batch_id)

    @abstractmethod
    def _aggregate(self, sales: DataFrame) -> DataFrame:
        """Aggregate a stream of sales."""

    @abstractmethod
    def _publish(self, aggregates: DataFrame, batch_id: int) -> None:
        """Write the aggregates emitted by a batch. They are running totals, so replays are idempotent."""


class CountryTotals(LiveAggregation):
    """Exact totals and means per country, with an approximate distinct customer count."""

    inputs = ("country", "customer_id", "quantity", "total_amount")
    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SnapshotTable(spark, f"{path}/totals"))

    def _aggregate(self, sales: DataFrame) -> DataFrame:
        return sales.groupBy("country").agg(
            F.sum("total_amount").alias("total_revenue"),
            F.count("*").alias("invoice_count"),
            mean("total_amount").alias("avg_order_value"),
            F.sum("quantity").alias("total_units_sold"),
            estimate_distinct_count("customer_id").alias("approx_customers"),
        )

    def _publish(self, aggregates: DataFrame, batch_id: int) -> None:
        self.table.replace(aggregates, batch_id)


class CustomerTotals(LiveAggregation):
    """Running totals per known customer. Each batch upserts only the customers that changed."""

    inputs = (
        "customer_id",
        "invoice_no",
        "invoice_date",
        "country",
        "total_amount",
        "line_id",
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, KeyedTable(spark, f"{path}/customers", ["customer_id"])
        )

    def _aggregate(self, sales: DataFrame) -> DataFrame:
        customer_sales = sales.filter(IS_KNOWN_CUSTOMER)
        # Streaming queries don't support distinct counts, so deduplicate orders before counting them.
        new_orders = customer_sales.select(
            "customer_id", F.col("invoice_no").alias("new_order")
        ).dropDuplicates()
        return (
            customer_sales.unionByName(new_orders, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                F.sum("total_amount").alias("total_spent"),
                F.count("total_amount").alias("line_count"),
                F.count("new_order").alias("order_count"),
                F.min("invoice_date").alias("first_purchase"),
                F.max("invoice_date").alias("last_purchase"),
                F.max_by("country", "line_id").alias("latest_country"),
            )
        )

    def _publish(self, aggregates: DataFrame, batch_id: int) -> None:
        self.table.upsert(aggregates, batch_id)


class WeeklyBestSellers(LiveAggregation):
    """Top products by revenue per week, updated no matter how late a sale arrives."""

    inputs = ("stock_code", "invoice_date", "quantity", "total_amount")

    def __init__(self, spark: SparkSession, path: str, places: int = 10):
        super().__init__(spark, path, SnapshotTable(spark, f"{path}/board"))
        self.places = places

    def _create_tables(self, empty_aggregates: DataFrame) -> None:
        self.table.create(self._board(empty_aggregates).schema)

    def _aggregate(self, sales: DataFrame) -> DataFrame:
        return (
            sales.filter(F.col("invoice_date").isNotNull())
            .groupBy(week_start("invoice_date").alias("week_start"), "stock_code")
            .agg(
                F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units")
            )
        )

    def _publish(self, aggregates: DataFrame, batch_id: int) -> None:
        # Totals never decrease, so only products updated in this batch can enter the leaderboard.
        candidates = (
            aggregates.unionByName(self.table.read(before=batch_id).drop("rank_no"))
            .groupBy("week_start", "stock_code")
            .agg(F.max("revenue").alias("revenue"), F.max("units").alias("units"))
        )
        self.table.replace(self._board(candidates), batch_id)

    def _board(self, totals: DataFrame) -> DataFrame:
        leaderboard = get_best_sellers(totals, ["week_start"], self.places)
        return leaderboard.select(
            "week_start", "stock_code", "rank_no", "revenue", "units"
        )


class HourlyWindows(LiveAggregation):
    """Revenue by hour of sale and country, excluding sales that arrive more than a day late.

    A sale is on time if it is dated at most a day before or an hour after its own `received_at`.
    All others are quarantined in `set_aside`. A watermark would depend on other lines' timestamps and
    drop on-time sales whenever those jump backward or forward. No watermark is used, since one state
    row per hour and country is negligible compared with the deduplication state kept by cleaning.
    """

    inputs = (
        *LINE_KEY,
        "line_id",
        "received_at",
        "invoice_date",
        "country",
        "quantity",
        "total_amount",
    )
    LATEST = timedelta(hours=24)
    EARLIEST = timedelta(hours=1)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            KeyedTable(spark, f"{path}/windows", ["window_start", "country"]),
        )
        self.set_aside = BatchTable(spark, f"{path}/set_aside")

    def _reason_to_set_aside(self) -> Column:
        sold_at = F.col("invoice_date")
        received_at = F.col("received_at")
        return (
            F.when(sold_at.isNull(), "undated")
            .when(sold_at < received_at - F.lit(self.LATEST), "late")
            .when(sold_at > received_at + F.lit(self.EARLIEST), "early")
        )

    def _create_tables(self, empty_aggregates: DataFrame) -> None:
        super()._create_tables(empty_aggregates)
        empty_sales = create_empty_df(empty_aggregates.sparkSession, self._sales.schema)
        self.set_aside.create(
            empty_sales.withColumn("reason", self._reason_to_set_aside()).schema
        )

    def _keep_sales(self, sales: DataFrame, batch_id: int, sale_count: int) -> None:
        if sale_count:
            classified = sales.withColumn("reason", self._reason_to_set_aside())
            outputs = {
                self._sales: classified.filter("reason IS NULL").drop("reason"),
                self.set_aside: classified.filter("reason IS NOT NULL"),
            }
            run_concurrently(
                sales.sparkSession,
                lambda table: table.append(outputs[table], batch_id),
                outputs,
            )

    def _aggregate(self, sales: DataFrame) -> DataFrame:
        return sales.groupBy(
            hour_start("invoice_date").alias("window_start"), "country"
        ).agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("revenue"),
        )

    def _publish(self, aggregates: DataFrame, batch_id: int) -> None:
        self.table.upsert(aggregates, batch_id)
