"""Tests for both warehouse backends and for loading tables with declared column types.

The database is an embedded Derby instance running in the test process.
"""

from decimal import Decimal

import pytest

from tests.comparing import assert_rows_equal
from tests.samples import make_df, make_raw_line, make_received_lines
from tillroll.jobs.declared_load import load_declared_tables
from tillroll.operators.cleaning import clean_sales
from tillroll.sources.warehouse import FolderWarehouse

NOTES_SCHEMA = "note STRING, amount DECIMAL(10, 2)"


def test_overflowing_totals_are_split_across_rows_preserving_sums(spark, tmp_path):
    lines = [make_raw_line(str(i), "A", "1999999", "49.99") for i in range(20_001)]
    warehouse = FolderWarehouse(spark, tmp_path)
    expected_revenue = 20_001 * 1_999_999 * Decimal("49.99")
    load_declared_tables(
        clean_sales(make_df(spark, "invoice_lines", make_received_lines(lines))),
        warehouse,
    )
    country_totals_sql = "SELECT count(*), sum(total_revenue), sum(invoice_count), sum(unique_customers) FROM sales_by_country"
    assert_rows_equal(
        warehouse.query(country_totals_sql), [(2, expected_revenue, 20_001, 1)]
    )
    product_totals_sql = (
        "SELECT sum(total_revenue), sum(total_qty_sold) FROM sales_by_product"
    )
    assert_rows_equal(
        warehouse.query(product_totals_sql), [(expected_revenue, 20_001 * 1_999_999)]
    )
