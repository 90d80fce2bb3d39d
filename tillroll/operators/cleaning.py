"""Clean raw invoice lines into typed, deduplicated sales.

A line's business key is its invoice number and stock code. Producers send duplicates, so only the
first line per key is kept. It is a sale if its key is non-null, its quantity and price are positive,
and it is not a return.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_fields
from tillroll.functions.fields import (
    FIELD_PARSERS,
    read_price,
    read_quantity,
    tidy_customer,
    tidy_description,
)
from tillroll.functions.money import line_amount
from tillroll.operators.keys import get_first_per_key
from tillroll.schemas import LINE_KEY, RETURN_PREFIX, UNKNOWN_CUSTOMER

NUMERIC_FIELDS = ("quantity", "unit_price")

# Cleaning rules as SQL predicates. An empty string is a valid key.
HAS_KEY = "invoice_no IS NOT NULL AND stock_code IS NOT NULL"
IS_RETURN = f"startswith(invoice_no, '{RETURN_PREFIX}')"
# Depends only on the key, so it can be applied before deduplication and pushed down to the scan.
HAS_SALE_KEY = f"{HAS_KEY} AND NOT {IS_RETURN}"
# Applies to typed lines; false rather than null if a number could not be parsed.
HAS_POSITIVE_NUMBERS = "coalesce(quantity > 0 AND unit_price > 0, false)"
# Applies to normalised lines; true if the customer has an account.
IS_KNOWN_CUSTOMER = f"customer_id <> '{UNKNOWN_CUSTOMER}'"


def cast_fields(
    lines: DataFrame, fields: Sequence[str] = tuple(FIELD_PARSERS)
) -> DataFrame:
    """Parse the given string `fields` into typed values; defaults to quantity, price and date."""
    return lines.withColumns({name: FIELD_PARSERS[name](name) for name in fields})


def _deduplicate_and_cast(lines: DataFrame, *order_by: Column | str) -> DataFrame:
    """Keep the first line per key according to `order_by` and cast its fields.

    Numbers are parsed before the shuffle, as each downstream filter would otherwise parse them again.
    Dates are the most expensive to parse, so they are parsed after it, on the deduplicated rows only.
    """
    return cast_fields(
        get_first_per_key(cast_fields(lines, NUMERIC_FIELDS), LINE_KEY, *order_by),
        ["invoice_date"],
    )


def to_sales(typed_lines: DataFrame) -> DataFrame:
    """Filter to valid sales, normalise their string columns and add amount and calendar fields."""
    return typed_lines.filter(f"{HAS_SALE_KEY} AND {HAS_POSITIVE_NUMBERS}").withColumns(
        {
            "description": tidy_description("description"),
            "customer_id": tidy_customer("customer_id"),
            "country": F.trim("country"),
            "total_amount": line_amount("quantity", "unit_price"),
            **calendar_fields("invoice_date"),
        }
    )


def clean_sales(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Keep the first line per key, then filter to sales. A key is dropped if its first line is invalid."""
    return to_sales(_deduplicate_and_cast(lines.filter(HAS_SALE_KEY), order_col))


def get_first_valid_sales(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Return the first valid line per key; `recovered` flags those that `clean_sales` drops."""
    non_key_cols = [name for name in lines.columns if name not in LINE_KEY]
    order_if_valid = f"CASE WHEN {HAS_POSITIVE_NUMBERS} THEN {order_col} END"
    deduplicated = (
        cast_fields(lines.filter(HAS_SALE_KEY))
        .groupBy(LINE_KEY)
        .agg(
            *(
                F.expr(f"min_by({name}, {order_if_valid}) AS {name}")
                for name in non_key_cols
            ),
            F.expr(f"min({order_col}) < min({order_if_valid}) AS recovered"),
        )
    )
    return to_sales(deduplicated)


def get_latest_valid_sales(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Return the latest valid line per key, for feeds in which later lines correct earlier ones."""
    valid_first = F.expr(HAS_POSITIVE_NUMBERS).desc()
    return to_sales(
        _deduplicate_and_cast(
            lines.filter(HAS_SALE_KEY), valid_first, F.desc(order_col)
        )
    )


def to_movements(typed_lines: DataFrame) -> DataFrame:
    """Filter to sales and returns, and add `is_return`, unsigned `units` and their `amount`."""
    is_valid_movement = (
        f"if({IS_RETURN}, quantity <> 0, quantity > 0) AND unit_price > 0"
    )
    return (
        typed_lines.filter(f"{HAS_KEY} AND {is_valid_movement}")
        .withColumns(
            {
                "customer_id": tidy_customer("customer_id"),
                "is_return": F.expr(IS_RETURN),
                "units": F.expr("abs(bigint(quantity))"),
            }
        )
        .withColumn("amount", line_amount("units", "unit_price"))
    )


def clean_movements(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Keep the first line per key, then filter to sales and returns."""
    return to_movements(_deduplicate_and_cast(lines.filter(HAS_KEY), order_col))


def with_rejection_reason(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Add a `reason` column naming the first cleaning rule that each raw line fails; null for a valid sale.

    To avoid skew, the first line per key is found by aggregation and joined back on the unique
    `order_col`, so the duplicates of a hot key are never shuffled to a single task.
    """
    first_lines = (
        lines.groupBy(LINE_KEY).agg(F.min(order_col).alias("_first")).select("_first")
    )
    reason = (
        F.when(F.isnull("_first"), "duplicate")
        .when(F.zeroifnull(read_quantity("quantity")) <= 0, "bad_quantity")
        .when(F.zeroifnull(read_price("unit_price")) <= 0, "bad_price")
        .when(F.isnull("invoice_no"), "missing_invoice_no")
        .when(F.isnull("stock_code"), "missing_stock_code")
        .when(F.expr(IS_RETURN), "return")
    )
    joined = lines.join(
        first_lines.hint("merge"), F.col(order_col) == F.col("_first"), "left"
    )
    return joined.select(*lines.columns, reason.alias("reason"))
