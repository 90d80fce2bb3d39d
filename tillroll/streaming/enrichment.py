"""Enrichment of streaming sales with warehouse history captured before the stream started."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import IS_KNOWN_CUSTOMER
from tillroll.schemas import LINE_KEY, create_empty_df
from tillroll.session import run_concurrently
from tillroll.sources.tables import BatchTable, SnapshotTable
from tillroll.streaming.arrivals import clean_stream
from tillroll.streaming.runtime import RunningJob, StreamOptions, start_counted_query

_SALE_COLUMNS = ("line_id", *LINE_KEY, "customer_id", "unit_price", "total_amount")


def build_history_lookups(transactions: DataFrame) -> dict[str, DataFrame]:
    """Build a lookup table for each enrichment column, with one row per join key."""
    priced_sales = transactions.filter("invoice_date IS NOT NULL AND unit_price > 0")
    known_customer_sales = transactions.filter(IS_KNOWN_CUSTOMER)
    aggregations = {
        "last_price": (
            priced_sales.groupBy("stock_code"),
            F.max_by("unit_price", F.struct("invoice_date", "row_id")),
        ),
        "last_purchase": (
            known_customer_sales.groupBy("customer_id"),
            F.max("invoice_date"),
        ),
        "bought_before": (
            known_customer_sales.groupBy("customer_id", "stock_code"),
            F.lit(True),
        ),
    }
    return {
        name: grouped.agg(agg_expr.alias(name))
        for name, (grouped, agg_expr) in aggregations.items()
    }


class EnrichedSales:
    """Appends each sale with the product's last price, the customer's last purchase and a repeat-purchase flag.

    The transaction `history` is aggregated once, when the job first starts. Replayed batches
    therefore produce the same results, and streamed sales never count as history.
    """

    def __init__(self, history: DataFrame, path: str):
        self._lookups = build_history_lookups(history)
        self._kept = {
            name: SnapshotTable(history.sparkSession, f"{path}/{name}")
            for name in self._lookups
        }
        self._table = BatchTable(history.sparkSession, f"{path}/sales")

    def start(self, lines: DataFrame, options: StreamOptions) -> RunningJob:
        """Start the job on a stream of raw lines ordered by `line_id`."""
        spark = lines.sparkSession
        sales = clean_stream(lines, _SALE_COLUMNS)
        run_concurrently(
            spark,
            lambda name: self._kept[name].replace(self._lookups[name], 0),
            self._kept,
        )
        lookups = {name: table.read() for name, table in self._kept.items()}
        self._table.create(
            _enrich_sales(create_empty_df(spark, sales.schema), lookups).schema
        )

        def write_batch(batch_df: DataFrame, batch_id: int, sale_count: int) -> None:
            if sale_count:
                self._table.append(_enrich_sales(batch_df, lookups), batch_id)

        return RunningJob(options, start_counted_query(sales, write_batch, options))

    def read(self) -> DataFrame:
        """Return all enriched sales written so far. Customer history columns are null for guests."""
        return self._table.read().drop("batch_id")


def _enrich_sales(sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    enriched = sales
    for name, lookup in lookups.items():
        join_keys = lookup.drop(name).columns
        # Spark broadcasts a small batch in this semi join, so the history is scanned but not shuffled.
        enriched = enriched.join(
            lookup.join(sales.select(join_keys), join_keys, "left_semi"),
            join_keys,
            "left",
        )
    bought_before_expr = (
        f"CASE WHEN {IS_KNOWN_CUSTOMER} THEN bought_before IS NOT NULL END"
    )
    return enriched.select(*_SALE_COLUMNS, *lookups).withColumn(
        "bought_before", F.expr(bought_before_expr)
    )
