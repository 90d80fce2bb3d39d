"""Field names and table schemas shared by all jobs.

Timestamps have no time zone and represent UTC, so results don't depend on the session time zone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def without_length_limits(schema: StructType) -> StructType:
    """Return the schema with VARCHAR columns converted to STRING, as DataFrames represent them."""
    return build_schema(
        **{
            field.name: (
                StringType()
                if isinstance(field.dataType, VarcharType)
                else field.dataType
            )
            for field in schema
        }
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs)


# The eight fields of an invoice line: column name -> name in CSV headers and JSON messages.
WIRE_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
FIELDS = tuple(WIRE_NAMES)
LINE_KEY = ["invoice_no", "stock_code"]

# The placeholder customer ID for guests, and the invoice number prefix for returns.
UNKNOWN_CUSTOMER = "Unknown"
RETURN_PREFIX = "C"

PRICE_TYPE = DecimalType(18, 4)
# Wide enough for any 32-bit quantity times any price.
AMOUNT_TYPE = DecimalType(26, 2)

WIRE_RECORD_SCHEMA = build_schema(**dict.fromkeys(WIRE_NAMES.values(), StringType()))

MESSAGE_SCHEMA = build_schema(
    msg_offset=LongType(),
    msg_time=TimestampNTZType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

SALE_SCHEMA = build_schema(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_date=TimestampNTZType(),
    unit_price=PRICE_TYPE,
    customer_id=StringType(),
    country=StringType(),
    total_amount=AMOUNT_TYPE,
    hour_of_day=IntegerType(),
    day_of_week=IntegerType(),
    sale_month=IntegerType(),
    sale_year=IntegerType(),
)

# Warehouse tables with declared schemas. Their column types are narrower than those in `SALE_SCHEMA`.
TABLE_SCHEMAS = {
    "retail_transactions": build_schema(
        line_id=LongType(),
        invoice_no=VarcharType(20),
        stock_code=VarcharType(20),
        description=StringType(),
        quantity=IntegerType(),
        invoice_date=TimestampNTZType(),
        unit_price=DecimalType(10, 2),
        total_amount=DecimalType(10, 2),
        customer_id=VarcharType(20),
        country=VarcharType(60),
        hour_of_day=IntegerType(),
        day_of_week=IntegerType(),
        sale_month=IntegerType(),
        sale_year=IntegerType(),
    ),
    "sales_by_country": build_schema(
        country=VarcharType(60),
        total_revenue=DecimalType(14, 2),
        invoice_count=IntegerType(),
        avg_order_value=DecimalType(10, 2),
        unique_customers=LongType(),
        total_units_sold=LongType(),
    ),
    "sales_by_product": build_schema(
        stock_code=VarcharType(20),
        description=StringType(),
        total_qty_sold=IntegerType(),
        total_revenue=DecimalType(14, 2),
        avg_unit_price=DoubleType(),
        unique_buyers=LongType(),
        countries_reached=LongType(),
    ),
}
# Added on write to every row of a table with a declared schema.
AUDIT_COLUMNS = build_schema(row_id=LongType(), inserted_at=TimestampNTZType())
