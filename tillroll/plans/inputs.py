"""Input tables, each stored in the data directory as a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators import marts
from tillroll.sources.warehouse import Warehouse

STORED_TRANSACTIONS = "stored_transactions"

# Schemas expected by the queries. Declaring them avoids a schema inference job on every read.
INPUT_SCHEMAS = {
    "invoice_lines": """
        line_id BIGINT, received_at TIMESTAMP_NTZ, invoice_no STRING, stock_code STRING,
        description STRING, quantity STRING, invoice_date STRING, unit_price STRING,
        customer_id STRING, country STRING""",
    "topic_messages": "msg_offset BIGINT, msg_time TIMESTAMP_NTZ, msg_key BINARY, msg_value BINARY",
    "csv_files": "file_id BIGINT, file_name STRING, csv_text STRING",
    STORED_TRANSACTIONS: """
        row_id BIGINT, invoice_no STRING, stock_code STRING, description STRING, quantity INT,
        invoice_date TIMESTAMP_NTZ, unit_price DECIMAL(10, 2), total_amount DECIMAL(10, 2),
        customer_id STRING, country STRING, inserted_at TIMESTAMP_NTZ""",
    "country_partials": """
        row_id BIGINT, country STRING, total_revenue DECIMAL(14, 2), invoice_count INT,
        avg_order_value DECIMAL(10, 2), unique_customers BIGINT, total_units_sold BIGINT,
        inserted_at TIMESTAMP_NTZ""",
    "product_partials": """
        row_id BIGINT, stock_code STRING, description STRING, total_qty_sold INT,
        total_revenue DECIMAL(14, 2), avg_unit_price DOUBLE, unique_buyers BIGINT,
        countries_reached BIGINT, inserted_at TIMESTAMP_NTZ""",
    "kpi_partials": """
        batch_id BIGINT, total_revenue DOUBLE, total_transactions BIGINT, unique_customers BIGINT,
        active_countries BIGINT, unique_products BIGINT, avg_basket_value DOUBLE,
        max_order_value DOUBLE, min_order_value DOUBLE, total_units_sold BIGINT,
        revenue_per_customer DOUBLE, computed_at STRING""",
    "hour_partials": """
        hour_of_day INT, total_revenue DOUBLE, transaction_count BIGINT, avg_order_value DOUBLE""",
    "month_partials": """
        sale_year INT, sale_month INT, total_revenue DOUBLE, invoice_count BIGINT,
        unique_customers BIGINT, avg_basket_value DOUBLE""",
    "weekday_partials": """
        day_of_week INT, total_revenue DOUBLE, transaction_count BIGINT, avg_order_value DOUBLE""",
    "customer_partials": """
        customer_id STRING, country STRING, total_spent DOUBLE, total_orders BIGINT,
        avg_order_value DOUBLE, total_units_bought BIGINT, last_purchase_date TIMESTAMP_NTZ""",
}

# Schemas of the per-batch aggregates in a warehouse that adds a row ID and a batch ID to each row.
_ID_COLUMNS_DDL = "row_id BIGINT, batch_id BIGINT"
INPUT_SCHEMAS |= {
    f"{report}_batches": f"{_ID_COLUMNS_DDL}, {INPUT_SCHEMAS[f'{report}_partials'].replace('row_id BIGINT,', '')}"
    for report in ("country", "product", "month", "customer")
} | {
    "slot_batches": f"""{_ID_COLUMNS_DDL}, report STRING, slot INT, total_revenue DOUBLE, transaction_count BIGINT,
        avg_order_value DOUBLE"""
}

# Maps each warehouse table to the input table that holds its previously loaded rows.
STORED_TABLES = {
    marts.TRANSACTIONS_TABLE: STORED_TRANSACTIONS,
    marts.BY_COUNTRY.table: "country_partials",
    marts.BY_PRODUCT.table: "product_partials",
    marts.KPIS.table: "kpi_partials",
    marts.BY_HOUR.table: "hour_partials",
    marts.BY_MONTH.table: "month_partials",
    marts.BY_WEEKDAY.table: "weekday_partials",
    marts.BY_CUSTOMER.table: "customer_partials",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw invoice lines with their eight string fields unparsed; `line_id` gives the arrival order."""
    return read_table(spark, data_dir, "invoice_lines")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived topic messages; `msg_offset` gives the arrival order."""
    return read_table(spark, data_dir, "topic_messages")


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full text of each exported CSV file; `file_id` gives the delivery order."""
    return read_table(spark, data_dir, "csv_files")


def stored(
    spark: SparkSession, data_dir: str, table: str = marts.TRANSACTIONS_TABLE
) -> DataFrame:
    """Read the previously loaded rows of a warehouse table (the transactions table by default)."""
    return read_table(spark, data_dir, STORED_TABLES[table])


def write_stored_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Export the eight warehouse tables to `data_dir` as Parquet.

    The warehouse must provide row IDs and insert timestamps, and the output paths must not already exist.
    """
    for table, name in STORED_TABLES.items():
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(INPUT_SCHEMAS[name])
        ]
        warehouse.read(table).select(columns).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
