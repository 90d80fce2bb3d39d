"""Load sales into the three warehouse tables with declared schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import utc_now
from tillroll.operators import marts
from tillroll.operators.declared import narrowed, split_overflowing, with_violation
from tillroll.schemas import AUDIT_COLUMNS, TABLE_SCHEMAS
from tillroll.session import run_concurrently
from tillroll.sources.scratch import Scratch
from tillroll.sources.warehouse import Warehouse

STORED_SCHEMAS = {
    table: StructType([*schema, *AUDIT_COLUMNS])
    for table, schema in TABLE_SCHEMAS.items()
}

# `monotonically_increasing_id` stores the row index in these low bits and the partition ID in the rest.
_ROW_INDEX_BITS = 33
# Row IDs are offset by batch_id * IDS_PER_BATCH. A bulk load may extend into later batches' ID ranges.
IDS_PER_BATCH = 2**32


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows that violate the schema of `table`."""
    return f"{table}_quarantine"


def next_batch_id(warehouse: Warehouse) -> int:
    """Return the first batch ID that follows all stored batches and has an unused row ID range."""
    max_row_ids = (
        warehouse.read(table).agg(F.max("row_id")).first()[0] or -1
        for table in TABLE_SCHEMAS
    )
    return (
        max(
            *map(warehouse.last_batch_id, TABLE_SCHEMAS),
            max(max_row_ids) // IDS_PER_BATCH,
        )
        + 1
    )


def load_declared_tables(
    sales_df: DataFrame, warehouse: Warehouse, batch_id: int | None = None
) -> int:
    """Append valid sales and their country and product totals, and return the batch ID.

    Stored rows get a unique `row_id` and an insertion timestamp. Sales with a value too long or
    too large are quarantined without truncation. A total that overflows its column is split across
    rows, so totals always reconcile with the stored sales. To resume a failed load, pass its `batch_id`.
    """
    if batch_id is None:
        for table, schema in STORED_SCHEMAS.items():
            warehouse.create(table, schema)
        batch_id = next_batch_id(warehouse)

    with Scratch(sales_df.sparkSession) as scratch:

        def validate_and_stage(table: str, df: DataFrame) -> DataFrame:
            # Persist serial numbers with the rows so a retried task assigns the same row IDs.
            checked_df = with_violation(df, TABLE_SCHEMAS[table])
            return scratch.table(
                checked_df.withColumn("serial", F.monotonically_increasing_id())
            )

        staged_dfs = {
            marts.TRANSACTIONS_TABLE: validate_and_stage(
                marts.TRANSACTIONS_TABLE, sales_df
            )
        }
        valid_df = staged_dfs[marts.TRANSACTIONS_TABLE].filter(
            F.col("violation").isNull()
        )
        for mart in (marts.BY_COUNTRY, marts.BY_PRODUCT):
            totals_df = split_overflowing(
                mart.summarize(valid_df), TABLE_SCHEMAS[mart.table], mart.summed
            )
            staged_dfs[mart.table] = validate_and_stage(mart.table, totals_df)
        run_concurrently(
            sales_df.sparkSession,
            lambda table: _append_with_quarantine(
                staged_dfs[table], warehouse, table, batch_id
            ),
            staged_dfs,
        )
    return batch_id


def _interleaved_row_ids(staged_df: DataFrame) -> Column:
    """Generate unique IDs interleaved across partitions. Raw serials would exhaust 64 bits within weeks."""
    partition_id = F.shiftright("serial", _ROW_INDEX_BITS)
    row_index = F.col("serial") % 2**_ROW_INDEX_BITS
    num_partitions = staged_df.agg(F.zeroifnull(F.max(partition_id)) + 1).first()[0]
    return row_index * num_partitions + partition_id + 1


def _append_with_quarantine(
    staged_df: DataFrame, warehouse: Warehouse, table: str, batch_id: int
) -> None:
    schema = TABLE_SCHEMAS[table]
    is_valid = F.col("violation").isNull()
    warehouse.create(table, STORED_SCHEMAS[table])
    invalid_df = staged_df.filter(~is_valid).drop("serial")
    warehouse.create(quarantine_table_name(table), invalid_df.schema)
    audit_cols = {
        "row_id": _interleaved_row_ids(staged_df) + batch_id * IDS_PER_BATCH,
        "inserted_at": utc_now(),
    }
    valid_df = (
        narrowed(staged_df.filter(is_valid), schema)
        .withColumns(audit_cols)
        .drop("violation", "serial")
    )
    warehouse.append(table, valid_df, batch_id)
    warehouse.append(quarantine_table_name(table), invalid_df, batch_id)
