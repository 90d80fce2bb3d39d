"""Views of the stored transactions table shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_fields
from tillroll.operators.cleaning import IS_KNOWN_CUSTOMER
from tillroll.operators.keys import get_first_per_key
from tillroll.schemas import AMOUNT_TYPE, LINE_KEY, PRICE_TYPE

# Columns that indicate write order. Every table has at least one of them.
_WRITE_ORDER = ("row_id", "batch_id", "inserted_at")


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the first row written for each business key; later duplicates come from replayed batches."""
    return get_first_per_key(
        transactions,
        LINE_KEY,
        next(name for name in _WRITE_ORDER if name in transactions.columns),
    )


def deduplicate_with_counts(
    df: DataFrame,
    key_cols: Sequence[str] = tuple(LINE_KEY),
    order_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by`, and count dropped duplicates in `copies_removed`."""
    non_key_struct = F.struct(*(name for name in df.columns if name not in key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(
            F.min_by(non_key_struct, F.struct(*order_by)).alias("first"),
            (F.count("*") - 1).alias("copies_removed"),
        )
        .select("*", "first.*")
        .select(*df.columns, "copies_removed")
    )


def with_calendar_fields(transactions: DataFrame) -> DataFrame:
    """Add the calendar fields that the marts group by."""
    return transactions.withColumns(calendar_fields("invoice_date"))


def to_sales_schema(transactions: DataFrame) -> DataFrame:
    """Cast monetary columns and add calendar fields to match the cleaned sales schema."""
    return with_calendar_fields(transactions).withColumns(
        {
            "unit_price": F.col("unit_price").cast(PRICE_TYPE),
            "total_amount": F.col("total_amount").cast(AMOUNT_TYPE),
        }
    )


def filter_dated_rows(transactions: DataFrame) -> DataFrame:
    """Keep rows with a non-null `invoice_date` and derive `sale_date` from it."""
    has_date = F.col("invoice_date").isNotNull()
    return transactions.filter(has_date).withColumn(
        "sale_date", F.to_date("invoice_date")
    )


def filter_customer_purchases(transactions: DataFrame) -> DataFrame:
    """Keep rows with a sale date and a known customer."""
    return filter_dated_rows(transactions).filter(IS_KNOWN_CUSTOMER)


def get_latest_sale_date(df: DataFrame) -> Column:
    """Eagerly compute the maximum `sale_date` and return it as a literal for downstream steps."""
    return F.lit(df.agg(F.max("sale_date")).first()[0]).cast("date")
