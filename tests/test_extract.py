"""Tests for CSV ingestion, with Python's csv module as the reference. The malformed files are synthetic."""

import csv
import io
import json
import os
import random

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, connect_duckdb
from tests.samples import START, make_arrow_table, make_df
from tillroll.operators.csv_records import (
    RECORD_ORDER,
    audit_csv_files,
    parse_csv_records,
    split_csv_records,
)
from tillroll.plans.ingest import queries
from tillroll.plans.inputs import INPUT_SCHEMAS
from tillroll.plans.statements import load_statement
from tillroll.schemas import FIELDS, WIRE_NAMES
from tillroll.session import session_settings
from tillroll.sources import csv_files
from tillroll.sources.csv_files import CHUNK_LINES, read_records
from tillroll.sources.topics import FolderTopic

HEADER = ",".join(WIRE_NAMES.values())
CSV_FRAGMENTS = ["a", "é", " ", ",", ",", '"', '""', "\n", "\r\n"]
CSV_FILES = [
    f'{HEADER}\r\n1,A,"MUG, ""BIG""\r\nBLUE",\xa02 ,3/7/2025 9:05,2.50,,France\r\n\r\n1,B\r\n,,,,,,,',
    'Country,Shop,InvoiceNo,quantity\n\nSpain,x,2,9,surplus\nPeru,x,3\n Chile ,9" POT,4,9\n',
    "InvoiceNo,InvoiceNo\nfirst,last\n \n",
    HEADER,
    "",
]


def expected_lines(text: str) -> list[tuple]:
    """Return the record number and eight fields of each complete record."""
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    defaults = dict.fromkeys(WIRE_NAMES.values(), "") | {
        "Quantity": "0",
        "UnitPrice": "0",
    }
    return [
        (
            record_no,
            *(
                dict(zip(header, record)).get(name, default).strip()
                for name, default in defaults.items()
            ),
        )
        for record_no, record in enumerate(records, 1)
        if len(record) >= len(header)
    ]


def complete_lines(records):
    return parse_csv_records(records).filter("short_record IS NULL")


def test_parsing_matches_python_csv_reader_on_random_input(spark):
    rng = random.Random(3)
    texts = CSV_FILES + [
        "InvoiceNo,Country\n" + "".join(rng.choices(CSV_FRAGMENTS, k=25))
        for _ in range(1500)
    ]
    files = make_df(
        spark,
        "csv_files",
        [(file_id, "export.csv", text) for file_id, text in enumerate(texts)],
    )
    assert_rows_equal(
        complete_lines(split_csv_records(files)).select(
            "file_id", "record_no", *FIELDS
        ),
        [
            (file_id, *record)
            for file_id, text in enumerate(texts)
            for record in expected_lines(text)
        ],
    )


@pytest.mark.parametrize("chunk_lines", [1, 7, CHUNK_LINES])
def test_files_are_read_in_mtime_order_for_any_chunk_size(spark, tmp_path, chunk_lines):
    long_csv = "InvoiceNo,Country\n" + "".join(
        f'{n},"Peru, {n}"\n' for n in range(3000)
    )
    fuzzed_csv = '\n\r\nInvoiceNo,"Note\n",Country\n' + "".join(
        random.Random(8).choices(CSV_FRAGMENTS, k=20_000)
    )
    texts = [long_csv, fuzzed_csv, *CSV_FILES]
    for index, text in enumerate(texts):
        path = tmp_path / f"{9 - index}.csv"
        path.write_bytes(text.encode("utf-8-sig"))
        os.utime(path, (1000 + index, 1000 + index))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        lines = complete_lines(read_records(spark, str(tmp_path), chunk_lines))
        actual = [
            tuple(row) for row in lines.orderBy(RECORD_ORDER).select(*FIELDS).collect()
        ]
    assert actual == [record[1:] for text in texts for record in expected_lines(text)]


def test_unclosed_quote_in_long_file_raises_with_location(spark, tmp_path, monkeypatch):
    (tmp_path / "export.csv").write_text(
        "InvoiceNo,Country\n" + "1,Peru\n" * 24 + '2,"Peru\n' + "3,Peru\n" * 99
    )
    assert read_records(spark, str(tmp_path), chunk_lines=10).count() == 25
    monkeypatch.setattr(csv_files, "MAX_JOINED_LINES", 50)
    with pytest.raises(Exception, match=r"quote after line 20 of \S+export.csv"):
        read_records(spark, str(tmp_path), chunk_lines=10)


def test_file_audit_matches_python_reference(spark, small_data):
    archived_files = (
        connect_duckdb(small_data)
        .sql("SELECT csv_text FROM csv_files ORDER BY file_id")
        .fetchall()
    )
    texts = CSV_FILES * 2 + [text for (text,) in archived_files]

    def audit_file(file_id: int, text: str) -> tuple:
        header, *records = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        return (
            [name for name in WIRE_NAMES.values() if name not in header],
            [name for name in dict.fromkeys(header) if name not in WIRE_NAMES.values()],
            len(records),
            sum(len(record) < len(header) for record in records),
            sum(len(record) > len(header) for record in records),
            texts.index(text) if text in texts[:file_id] else None,
        )

    files = make_df(
        spark,
        "csv_files",
        [(file_id, "export.csv", text) for file_id, text in enumerate(texts)],
    )
    assert_rows_equal(
        audit_csv_files(files),
        [(n, "export.csv", *audit_file(n, text)) for n, text in enumerate(texts)],
    )


def test_csv_files_are_aggregated_into_monthly_dataset(spark, tmp_path):
    march, april = "3/7/2025 9:05", "4/1/2025 0:00"
    first_csv = f"{HEADER}\n1,A,,2,{march},1.50,17,\n1,B,,-1,{march},1,17,\n2,A,,1,,7,,\nC3,A,,1,{april},1,17,"
    second_csv = (
        f"{HEADER}\n 1 ,A,,9,{april},9,17,\n1,B,,1,{april},1,17,\n4,A,,1,{march},1,18,"
    )
    files = make_df(
        spark,
        "csv_files",
        [(2, "b.csv", second_csv), (1, "a.csv", first_csv), (3, "a.csv", first_csv)],
    )
    files.write.parquet(f"{tmp_path}/csv_files.parquet")
    monthly_df = queries.csv_to_dashboard(spark, str(tmp_path))
    assert_rows_equal(
        monthly_df.drop("date_mois"),
        [(2025, 3, 4.0, 2, 2, 2.0), (None, None, 7.0, 1, 1, 7.0)],
    )


def test_monthly_totals_from_edge_case_files_match_reference_sql(
    spark, awkward_data, tmp_path
):
    files = (
        connect_duckdb(awkward_data)
        .sql("SELECT csv_text FROM csv_files ORDER BY file_id")
        .fetchall()
    )
    records = [record[1:] for (text,) in files for record in expected_lines(text)]
    lines = make_arrow_table(
        INPUT_SCHEMAS["invoice_lines"],
        [(n, START, *record) for n, record in enumerate(records)],
    )
    pq.write_table(lines, tmp_path / "invoice_lines.parquet")
    columns = ("sale_year", "sale_month", "total_revenue", "invoice_count")
    expected = (
        connect_duckdb(tmp_path)
        .sql(load_statement("sales_by_month"))
        .select(*columns)
        .fetchall()
    )
    assert len(expected) > 3
    assert_rows_equal(
        queries.csv_to_dashboard(spark, awkward_data).select(*columns), expected
    )
