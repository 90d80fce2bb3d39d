"""Builders for small test inputs. All rows are synthetic, including the corrupted ones."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.plans.inputs import INPUT_SCHEMAS
from tillroll.schemas import WIRE_NAMES

START = datetime(2025, 3, 7, 9, 0)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings keyed by column name; missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame; `schema` is either a DDL string or the name of an input table."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_line(
    invoice_no, stock_code, quantity="1", unit_price="2.50", **overrides
) -> dict:
    """Build a raw invoice line whose defaults describe a valid sale."""
    defaults = {
        "description": "Mug",
        "invoice_date": "3/7/2025 9:05",
        "customer_id": "17",
        "country": "France",
    }
    fields = {"invoice_no": invoice_no, "stock_code": stock_code, "quantity": quantity}
    return defaults | fields | {"unit_price": unit_price} | overrides


def make_received_lines(lines: Iterable[Mapping], first_id: int = 0) -> list[dict]:
    """Add sequential line IDs and `received_at` timestamps one minute apart, unless already set."""
    return [
        {
            "line_id": line_id,
            "received_at": START + timedelta(minutes=line_id),
            **fields,
        }
        for line_id, fields in enumerate(lines, first_id)
    ]


def make_messages(
    payloads: Iterable[Mapping | bytes | None], first_offset: int = 0
) -> list[dict]:
    """Build topic messages with sequential offsets from invoice line fields or raw bytes."""
    messages = []
    for offset, payload in enumerate(payloads, first_offset):
        key, value = None, payload
        if isinstance(payload, Mapping):
            key = payload["invoice_no"].encode() if payload["invoice_no"] else None
            value = json.dumps(
                {wire_name: payload[name] for name, wire_name in WIRE_NAMES.items()}
            ).encode()
        timestamp = START + timedelta(hours=offset)
        messages.append(
            {
                "msg_offset": offset,
                "msg_time": timestamp,
                "msg_key": key,
                "msg_value": value,
            }
        )
    return messages


def make_sale(invoice_no, stock_code, amount="1.00", day=0, **overrides) -> dict:
    """Build a stored sale of one unit, dated `day` days after `START` (null date if `day` is None)."""
    return {
        "invoice_no": invoice_no,
        "stock_code": stock_code,
        "description": "MUG",
        "quantity": 1,
        "invoice_date": None if day is None else START + timedelta(days=day),
        "unit_price": Decimal(amount),
        "total_amount": Decimal(amount),
        "customer_id": "17",
        "country": "France",
        "inserted_at": START,
        **overrides,
    }


def make_transactions_df(spark: SparkSession, sales: Iterable[Mapping]) -> DataFrame:
    """Build a `stored_transactions` DataFrame from the given sales."""
    return make_df(
        spark,
        "stored_transactions",
        [{"row_id": n, **row} for n, row in enumerate(sales, 1)],
    )
