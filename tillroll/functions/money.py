"""Money arithmetic. Amounts stay decimal, so sums don't depend on how rows are partitioned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.schemas import AMOUNT_TYPE

# Represents amounts stored as floating point without rounding them to cents.
HIGH_PRECISION_DECIMAL = DecimalType(38, 10)

# SQL for the unrounded mean of a column. Spark's built-in `avg` rounds decimals to the input scale + 4.
MEAN_SQL_TEMPLATE = "try_divide(double(sum({0})), count({0}))"


def line_amount(quantity_col: str, unit_price_col: str) -> Column:
    """Multiply quantity by unit price exactly, then round half up to cents."""
    return F.expr(
        f"CAST(CAST({quantity_col} AS DECIMAL(10, 0)) * {unit_price_col} AS {AMOUNT_TYPE.simpleString()})"
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is null or zero."""
    return F.try_divide(
        F.call_function("double", numerator), F.call_function("double", denominator)
    )


def mean(column: str) -> Column:
    """Return an aggregate expression for the unrounded mean of a column."""
    return F.expr(MEAN_SQL_TEMPLATE.format(column))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type reports use for monetary amounts."""
    decimal_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns({name: F.expr(f"double(`{name}`)") for name in decimal_cols})
