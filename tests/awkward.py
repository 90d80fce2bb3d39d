"""Generate a complete set of input tables in which nearly every row is an edge case.

All data is synthetic, including the corrupted text. One hot business key holds a third of the rows,
timestamps arrive out of order, and values have low cardinality so that ties are common.
"""

import csv
import io
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.samples import (
    START,
    make_arrow_table,
    make_raw_line,
    make_sale,
    make_messages,
)
from tillroll.plans.inputs import INPUT_SCHEMAS
from tillroll.schemas import WIRE_NAMES

STOCK_CODES = [
    "A",
    "B",
    "b",
    "C",
    "D",
    "E",
    "",
    " A",
    "Ä",
    "\U0001f600",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "X" * 21,
]
COUNTRY_VALUES = [
    "France",
    "France",
    " France ",
    "FRANCE",
    "Spain",
    "",
    None,
    "Côte\td'Or",
    "Y" * 61,
]
CUSTOMER_IDS = [
    "17",
    "17",
    "17",
    " 17",
    "18",
    "19",
    "20",
    "21",
    "Unknown",
    "",
    "  ",
    None,
    "9" * 21,
]
DESCRIPTIONS = ["Mug", "mug!", "  tête-à-tête\n", "", None, "--", "a b", 'say "hi"']
QUANTITIES = [
    "1",
    "2",
    "3",
    " 4\t",
    "+5",
    "6.9",
    "0",
    "-2",
    "-2147483648",
    "2147483648",
    "1e2",
    "",
    None,
]
PRICES = [
    "2.50",
    "2.5",
    "0.004",
    "1.005",
    ".85",
    "1.5e1",
    " 3 ",
    "0",
    "-1",
    "NaN",
    "3,45",
    "1e8",
    None,
]
INVALID_DATES = [
    "2/30/2025 9:05",
    "2025-03-07 09:05",
    "3/7/2025 24:00",
    "",
    None,
    "1/1/1999 0:00",
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"not json",
    b'{"InvoiceNo": "1", "StockCode": "A"',
    b'[{"InvoiceNo": "1"}]',
    b'{"InvoiceNo": "\xff"}',
    b"{}",
    b'{"InvoiceNo": 7, "StockCode": "A", "Quantity": 2, "UnitPrice": 1.5, "Tags": [1], "Gift": true}',
    b'{"invoiceno": "8", "StockCode": null, "Shop": {"Country": "Peru"}}',
]


def _random_raw_line(rng: random.Random, index: int) -> dict:
    received_at = START + timedelta(
        hours=3 * index + rng.choice([0, 0, 0, -3, -200, 50])
    )
    sold_at = received_at - timedelta(minutes=rng.choice([0, 1, 1440, 1441, -60, -61]))
    valid_date = f"{sold_at.month}/{sold_at.day}/{sold_at.year} {sold_at.hour}:{sold_at.minute:02}"
    invoice_no = rng.choice(["", "", "", "", "C", "c"]) + str(
        index // 6 + rng.choice([0, 0, -9])
    )
    key = rng.choice([invoice_no] * 20 + [None, "", "1" * 21]), rng.choice(
        [*STOCK_CODES, *STOCK_CODES[:3] * 3, None]
    )
    return make_raw_line(
        *(("HOT", "A") if index % 3 == 0 else key),
        rng.choice(QUANTITIES + QUANTITIES[:3] * 5),
        rng.choice(PRICES + PRICES[:2] * 6),
        description=rng.choice(DESCRIPTIONS),
        invoice_date=valid_date if rng.random() < 0.85 else rng.choice(INVALID_DATES),
        customer_id=rng.choice(CUSTOMER_IDS),
        country=rng.choice(COUNTRY_VALUES),
        line_id=7 * index - 100,
        received_at=received_at,
    )


def _random_transaction(rng: random.Random, index: int) -> dict:
    key = (
        ("HOT", "A")
        if index % 3 == 0
        else (str(rng.randrange(90)), rng.choice(STOCK_CODES))
    )
    return make_sale(
        *key,
        rng.choice(
            [
                "2.50",
                "2.50",
                "2.50",
                "7.50",
                "7.51",
                "0.00",
                "-4.00",
                "1200.00",
                "99999999.99",
            ]
        ),
        rng.choice([None, -700, *range(-420, 0, 9)]),
        description=rng.choice(DESCRIPTIONS),
        quantity=rng.choice([1, 2, 0, -3, 2**31 - 1]),
        customer_id=rng.choice(["Unknown", "", "17", "17", str(rng.randrange(40))]),
        country=rng.choice(COUNTRY_VALUES),
        inserted_at=START + timedelta(days=rng.randrange(70)),
        row_id=index * 37 % 1009,
    )


def _random_partial_aggregate(rng: random.Random, schema: str, index: int) -> dict:
    """Generate a per-batch row for any of the seven aggregate tables."""
    values_by_name = {
        "row_id": [index],
        "country": COUNTRY_VALUES,
        "stock_code": STOCK_CODES,
        "description": DESCRIPTIONS,
        "customer_id": ["17", "18", "", "Unknown"],
        "batch_id": range(25),
        "report": ["hour", "weekday"],
        "slot": [None, 1, 7],
        "hour_of_day": [None, 0, 9, 23],
        "day_of_week": [None, 0, 1, 7, 8],
        "sale_year": [None, 0, 2024, 10_000],
        "sale_month": [None, 0, 2, 13],
        "computed_at": ["2024-01-02 03:04:05", "2024-01-02 03:04:06"],
        "last_purchase_date": [None, START],
    }
    values_by_type = {
        "double": [0.1, 0.2, 2.675, 1234.56],
        "decimal": [Decimal("0.10"), Decimal("2.50"), Decimal("0.00")],
        "int": [0, 1, 2**31 - 1],
        "timestamp": [START, START + timedelta(days=40)],
    }
    return {
        column.name: rng.choice(
            values_by_name.get(column.name)
            or next(
                values_by_type[dtype]
                for dtype in values_by_type
                if dtype in str(column.type)
            )
        )
        for column in make_arrow_table(schema, []).schema
    }


def _random_csv_file(file_index: int) -> dict:
    """Generate a CSV export with shuffled columns and occasional truncated records. Two files are duplicates."""
    rng = random.Random(file_index % 8)
    buffer = io.StringIO()
    columns = rng.sample(list(WIRE_NAMES), len(WIRE_NAMES))
    writer = csv.writer(buffer)
    writer.writerow(WIRE_NAMES[name] for name in columns)
    for row_index in range(rng.randrange(90)):
        fields = _random_raw_line(rng, file_index % 8 * 90 + row_index)
        writer.writerow(
            fields[name] for name in columns[: rng.choice([3, *[len(columns)] * 9])]
        )
    return {
        "file_id": 5 * file_index,
        "file_name": "export.csv",
        "csv_text": buffer.getvalue(),
    }


def write_tables(output_dir: Path, num_rows: int = 900) -> str:
    """Write all input tables as Parquet, with `num_rows` rows in each main table, and return the directory."""
    rng = random.Random(7)
    payloads = [
        rng.choice(MALFORMED_MESSAGES) if n % 10 == 1 else _random_raw_line(rng, n)
        for n in range(num_rows)
    ]
    tables = {
        "invoice_lines": [_random_raw_line(rng, index) for index in range(num_rows)],
        "topic_messages": make_messages(payloads),
        "stored_transactions": [
            _random_transaction(rng, index) for index in range(num_rows)
        ],
        "csv_files": [_random_csv_file(index) for index in range(10)],
    }
    for name, schema in INPUT_SCHEMAS.items():
        if name not in tables:
            tables[name] = [
                _random_partial_aggregate(rng, schema, index)
                for index in range(num_rows // 15)
            ]
        rng.shuffle(tables[name])
        pq.write_table(
            make_arrow_table(schema, tables[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
