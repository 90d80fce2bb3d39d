"""Warehouses: collections of named tables written by loads and read by reports."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.schemas import WIRE_NAMES, build_schema
from tillroll.session import session_settings
from tillroll.sources.folders import Folder
from tillroll.sources.tables import BatchTable, validate_schema

# Internal column name -> stored name in a warehouse that uses the export naming convention.
EXPORT_NAMES = WIRE_NAMES | {
    "total_amount": "TotalAmount",
    "sale_year": "year",
    "sale_month": "month",
    "row_id": "id",
}
# Parse double-quoted text as identifiers, as SQL databases do.
_ANSI_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


class Warehouse(Protocol):
    """Interface for a job's target storage, either a folder or a database."""

    def create(self, name: str, schema: StructType) -> None:
        """Create the table if it does not exist. Fail if it exists with a different schema."""

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, so retrying after a failure creates no duplicates."""

    def read(self, name: str) -> DataFrame:
        """Return all rows of the table, including the `batch_id` column."""

    def last_batch_id(self, name: str) -> int:
        """Return the table's highest batch ID, or -1 if it has no batches."""

    def query(self, sql: str) -> DataFrame:
        """Run a SQL query against the tables and return the result."""


class FolderWarehouse:
    """A `Warehouse` that stores each table as Parquet in its own subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._tables: dict[str, BatchTable] = {}

    def table(self, name: str) -> BatchTable:
        """Return a handle to the named table, which may not exist yet."""
        if name not in self._tables:
            self._tables[name] = BatchTable(self.spark, self.folder / name)
        return self._tables[name]

    def create(self, name: str, schema: StructType) -> None:
        self.table(name).create(schema)
        validate_schema(schema, self.table(name).schema, name)

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        self.table(name).append(df, batch_id)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def last_batch_id(self, name: str) -> int:
        return self.table(name).last_number()

    def query(self, sql: str) -> DataFrame:
        """Register each table as a temporary view of the same name and run the query with Spark SQL."""
        for name in self.folder.names():
            if self.table(name).exists():
                self.read(name).createOrReplaceTempView(name)
        with session_settings(self.spark, _ANSI_SQL_SETTINGS):
            return self.spark.sql(sql)


class ExportNamedWarehouse:
    """A `Warehouse` wrapper that stores columns under their export names, e.g. `InvoiceNo`, `Country`, `year`.

    Jobs read and write the internal names, while `query` and external readers see the export names.
    """

    def __init__(self, warehouse: Warehouse):
        self._tables = warehouse

    def create(self, name: str, schema: StructType) -> None:
        columns = {
            EXPORT_NAMES.get(field.name, field.name): field.dataType for field in schema
        }
        self._tables.create(name, build_schema(**columns))

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        self._tables.append(name, df.withColumnsRenamed(EXPORT_NAMES), batch_id)

    def read(self, name: str) -> DataFrame:
        return self._tables.read(name).withColumnsRenamed(
            {stored: column for column, stored in EXPORT_NAMES.items()}
        )

    def last_batch_id(self, name: str) -> int:
        return self._tables.last_batch_id(name)

    def query(self, sql: str) -> DataFrame:
        return self._tables.query(sql)
