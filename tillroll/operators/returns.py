"""Reconcile returns with sales, using the movements produced by `cleaning.clean_movements`."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tillroll.functions.dates import epoch_micros
from tillroll.functions.money import safe_divide
from tillroll.operators.cleaning import IS_KNOWN_CUSTOMER
from tillroll.operators.running import with_running_aggregates
from tillroll.schemas import build_schema
from tillroll.session import materialize

PURCHASE_KEY = ["customer_id", "stock_code"]
EXCESS_RETURN_SCHEMA = build_schema(
    return_line_id=LongType(),
    received_at=TimestampNTZType(),
    customer_id=StringType(),
    stock_code=StringType(),
    units_returned=LongType(),
    units_bought=LongType(),
)

_MICROSECOND = timedelta(microseconds=1)
_MICROSECONDS_PER_HOUR = timedelta(hours=1) // _MICROSECOND


def compute_net_sales(movements: DataFrame) -> DataFrame:
    """Compute sales and return totals, net revenue and return rate per product."""
    is_return = F.col("is_return")

    def sum_where(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    totals = movements.groupBy("stock_code").agg(
        sum_where("units", ~is_return).alias("units_sold"),
        sum_where("amount", ~is_return).alias("gross_revenue"),
        sum_where("units", is_return).alias("units_returned"),
        sum_where("amount", is_return).alias("returned_amount"),
    )
    return totals.withColumns(
        {
            "net_revenue": F.col("gross_revenue") - F.col("returned_amount"),
            "return_rate": safe_divide("units_returned", "units_sold"),
        }
    )


def match_to_sales(movements: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product at or before the return date.

    This as-of join avoids a many-to-many join of returns and sales. Movements are aggregated to one
    row per customer, product and minute, and the latest sale is forward-filled.
    """
    join_keys = [*PURCHASE_KEY, "invoice_date"]
    is_return = F.col("is_return")
    sale = F.col("sale")
    running_window = (
        Window.partitionBy(PURCHASE_KEY)
        .orderBy("invoice_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        movements.filter(f"{IS_KNOWN_CUSTOMER} AND invoice_date IS NOT NULL")
        .groupBy(join_keys)
        .agg(
            F.max(F.when(~is_return, F.col("line_id"))).alias("line_id"),
            F.max_by("units", F.when(~is_return, F.col("line_id"))).alias("units"),
            F.bool_or(is_return).alias("has_return"),
        )
        .withColumn(
            "sale",
            F.when(
                F.col("line_id").isNotNull(),
                F.struct("line_id", "units", "invoice_date"),
            ),
        )
        .withColumn("sale", F.last(sale, ignorenulls=True).over(running_window))
        .filter("has_return")
        .select(*join_keys, sale)
    )
    return (
        movements.filter(is_return)
        .join(matches, join_keys, "left")
        .select(
            F.col("line_id").alias("return_line_id"),
            *PURCHASE_KEY,
            F.col("units").alias("units_returned"),
            sale["line_id"].alias("sale_line_id"),
            sale["units"].alias("units_sold"),
            F.datediff("invoice_date", sale["invoice_date"]).alias("days_to_return"),
        )
    )


def find_excess_returns(
    returns: DataFrame,
    sales: DataFrame,
    lookback: timedelta,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Find returns whose quantity exceeds the customer's recent purchases of the product.

    A sale counts if it has a lower `line_id` and was received within `lookback` up to the return.
    Returns are never joined pairwise to sales, so a skewed customer-product key cannot cause a join explosion.
    `persist` materializes the single intermediate DataFrame.
    """
    returns = returns.withColumnRenamed("units", "units_returned")
    enriched = persist(_with_units_bought(returns, sales, PURCHASE_KEY, lookback))
    out_of_order = enriched.filter("is_overtaken")
    if not out_of_order.isEmpty():
        enriched = enriched.filter("NOT is_overtaken").unionByName(
            _recount_units_bought(out_of_order, sales, lookback)
        )
    excess = enriched.filter("units_returned > units_bought")
    return excess.withColumnRenamed("line_id", "return_line_id").select(
        EXCESS_RETURN_SCHEMA.names
    )


def _with_units_bought(
    returns: DataFrame, sales: DataFrame, key_cols: list[str], lookback: timedelta
) -> DataFrame:
    """Compute each return's `units_bought` as the change in per-key running totals over `lookback`.

    If `received_at` is out of order, the result may include sales with a higher `line_id`. Such
    returns are flagged with `is_overtaken`.
    """
    returns, sales = (
        df.withColumn("at", epoch_micros("received_at")) for df in (returns, sales)
    )
    # The start boundary has a null `line_id`, so it sorts before sales with the same timestamp.
    boundary_events = returns.selectExpr(
        *key_cols,
        "struct(line_id, received_at, units_returned) AS returned",
        f"stack(2, at - {lookback // _MICROSECOND}, bigint(NULL), -1, at, line_id, 1) AS (at, line_id, sign)",
    )
    sale_events = sales.selectExpr(
        *key_cols, "at", "line_id", "units", "line_id AS last_sale"
    )
    events = sale_events.unionByName(boundary_events, allowMissingColumns=True)
    hour = F.expr(f"floor(at / {_MICROSECONDS_PER_HOUR})")
    return (
        with_running_aggregates(
            events, key_cols, hour, ["at", "line_id"], ["units"], ["last_sale"]
        )
        .filter("sign IS NOT NULL")
        .select(*PURCHASE_KEY, "returned.*", "sign", "units", "last_sale")
        .groupBy(*PURCHASE_KEY, "line_id", "received_at", "units_returned")
        .agg(
            F.expr("zeroifnull(sum(sign * units)) AS units_bought"),
            F.expr("count_if(last_sale > line_id) > 0 AS is_overtaken"),
        )
    )


def _recount_units_bought(
    returns: DataFrame, sales: DataFrame, lookback: timedelta
) -> DataFrame:
    """Rerun `_with_units_bought` using only sales with a lower `line_id`, even for out-of-order timestamps.

    At the most significant bit where two IDs differ, the lower ID has a 0. Sales are therefore bucketed
    by each of their 0 bits and returns by each of their 1 bits, along with the prefix of higher bits.
    A return then shares exactly one bucket with each earlier sale and none with any later sale.
    """
    sales = sales.join(returns, PURCHASE_KEY, "left_semi")
    line_ids = returns.select("line_id").union(sales.select("line_id"))
    min_id, max_id = line_ids.agg(F.min("line_id"), F.max("line_id")).first()
    id_offset = F.col("line_id") - min_id
    bit_positions = F.sequence(F.lit(0), F.lit((max_id - min_id).bit_length()))

    def bucket_by_bit(df: DataFrame, bit_value: int) -> DataFrame:
        matching_bits = F.filter(
            bit_positions, lambda bit: F.bit_get(id_offset, bit) == bit_value
        )
        prefix = F.shiftright(F.call_function("shiftright", id_offset, F.col("bit")), 1)
        return df.withColumn("bit", F.explode_outer(matching_bits)).withColumn(
            "above", prefix
        )

    return _with_units_bought(
        bucket_by_bit(returns, 1),
        bucket_by_bit(sales, 0),
        [*PURCHASE_KEY, "bit", "above"],
        lookback,
    )
