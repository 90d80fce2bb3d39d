"""Tests for the cleaning rules, using synthetic invoice lines that each exercise one rule."""

from decimal import Decimal

import pytest

from tests.comparing import assert_rows_equal
from tests.samples import make_df, make_raw_line, make_received_lines
from tillroll.jobs.quarantine import write_accepted_and_rejected
from tillroll.operators import cleaning, marts
from tillroll.schemas import SALE_SCHEMA
from tillroll.sources.tables import SnapshotTable

# Pairs of (raw line, expected rejection reason); the reason is None for accepted lines.
CLEANING_CASES = [
    (make_raw_line("1", "A", "6", "2.55", description="T-LIGHT HOLDER"), None),
    (make_raw_line("1", "A", "3", "2.55"), "duplicate"),
    (make_raw_line("C2", "A", "-1"), "bad_quantity"),
    (make_raw_line("C3", "A", "2"), "return"),
    (make_raw_line("4", "A", "-5"), "bad_quantity"),
    (make_raw_line("4", "A", "5"), "duplicate"),
    (make_raw_line("5", "A", "56", "0"), "bad_price"),
    (make_raw_line("6", "A", "1", "1.005", customer_id="   ", country=" Spain "), None),
    (make_raw_line("7", "A", "6.7", "1.00", invoice_date="2010-12-05 13:05:00"), None),
    (make_raw_line("8", "A", "1", "0.001"), None),
    (make_raw_line("c9", "", "1", "2.00", customer_id=None, country=None), None),
    (make_raw_line("10", "A", "1", "NaN"), "bad_price"),
    (make_raw_line(None, "A"), "missing_invoice_no"),
    (make_raw_line(None, "A"), "duplicate"),
    (make_raw_line("11", None), "missing_stock_code"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return make_df(
        spark,
        "invoice_lines",
        reversed(make_received_lines(fields for fields, _ in CLEANING_CASES)),
    )


def test_clean_sales_casts_normalizes_and_computes_totals(lines):
    sales = cleaning.clean_sales(lines).select(SALE_SCHEMA.names)
    assert sales.schema.simpleString() == SALE_SCHEMA.simpleString()
    assert_rows_equal(
        sales.select(
            "invoice_no",
            "description",
            "customer_id",
            "country",
            "total_amount",
            "day_of_week",
        ),
        [
            ("1", "TLIGHT HOLDER", "17", "France", Decimal("15.30"), 6),
            ("6", "MUG", "Unknown", "Spain", Decimal("1.01"), 6),
            ("7", "MUG", "17", "France", Decimal("6.00"), None),
            ("8", "MUG", "17", "France", Decimal("0.00"), 6),
            ("c9", "MUG", "Unknown", None, Decimal("2.00"), 6),
        ],
    )


def test_redelivered_lines_are_deduplicated(spark, lines):
    redelivered_df = make_df(
        spark,
        "invoice_lines",
        make_received_lines((fields for fields, _ in CLEANING_CASES), first_id=100),
    )
    assert_rows_equal(
        cleaning.clean_sales(redelivered_df.union(lines)),
        cleaning.clean_sales(lines).collect(),
    )


def test_validating_before_deduplication_recovers_corrected_line(lines):
    sales = cleaning.get_first_valid_sales(lines)
    assert_rows_equal(
        sales.filter("recovered").select("invoice_no", "quantity"), [("4", 5)]
    )
    assert sales.filter("NOT recovered").count() == cleaning.clean_sales(lines).count()


def test_every_line_is_accepted_or_rejected_with_reason(spark, lines, tmp_path):
    output_table = SnapshotTable(spark, tmp_path)
    write_accepted_and_rejected(lines, output_table)
    assert [row.reason for row in output_table.read().orderBy("line_id").collect()] == [
        reason for _, reason in CLEANING_CASES
    ]
    assert spark.read.parquet(f"{tmp_path}/version=0/verdict=accepted").count() == 5


def test_max_total_amount_keeps_precision(spark):
    lines = make_df(
        spark,
        "invoice_lines",
        make_received_lines(
            [make_raw_line("1", "A", "2147483647", "99999999999999.9999")]
        ),
    )
    assert cleaning.clean_sales(lines).first().total_amount == Decimal(
        "214748364699999999785251.64"
    )


def test_kpis_with_no_sales(lines):
    kpis_df = marts.KPIS.summarize(
        cleaning.clean_sales(lines.filter("invoice_no = 'C3'"))
    )
    assert_rows_equal(kpis_df, [(None, 0, 0, 0, 0, None, None, None, None, None)])
