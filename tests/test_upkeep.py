"""Test that maintenance jobs are idempotent and recover from partial failures."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.samples import (
    START,
    make_df,
    make_raw_line,
    make_received_lines,
    make_sale,
    make_transactions_df,
)
from tillroll.functions.dates import month_start
from tillroll.jobs import upkeep
from tillroll.jobs.reporting import Dashboard
from tillroll.jobs.retention import RetentionResult, expire_customers
from tillroll.jobs.star_schema import DIMENSION_KEYS, StarSchema
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.stored import to_sales_schema, deduplicate_with_counts
from tillroll.plans import inputs
from tillroll.plans.statements import load_statement
from tillroll.schemas import LINE_KEY, SALE_SCHEMA
from tillroll.sources.tables import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)


@pytest.fixture(scope="module")
def old(spark):
    sales = [
        make_sale("1", "A", "2.50", description="KEPT"),
        make_sale("2", "A", "2.50", day=-40),
    ]
    return to_sales_schema(make_transactions_df(spark, sales)).select(SALE_SCHEMA.names)


@pytest.fixture(scope="module")
def new(spark):
    lines = [
        make_raw_line("1", "A", "4"),
        make_raw_line("2", "A"),
        make_raw_line("3", "A"),
        make_raw_line("4", "A", invoice_date=None),
    ]
    return clean_sales(
        make_df(spark, "invoice_lines", make_received_lines(lines))
    ).select(SALE_SCHEMA.names)


def test_insert_missing_is_idempotent(spark, old, new, tmp_path):
    target = BatchTable(spark, tmp_path)
    target.append(old)
    for _ in range(2):
        upkeep.insert_missing(new, target)
        assert_rows_equal(
            target.read().select("invoice_no", "quantity"), [(key, 1) for key in "1234"]
        )


def test_upsert_corrections_updates_only_numeric_columns_and_is_idempotent(
    spark, old, new, tmp_path
):
    target = KeyedTable(spark, tmp_path, LINE_KEY)
    target.seed(old.selectExpr("*", "'unchanged' AS outcome"))
    for _ in range(2):
        upkeep.upsert_corrections(new, target)
        assert_rows_equal(
            target.read()
            .filter("invoice_no < '4'")
            .select("invoice_no", "description", "quantity", "outcome"),
            [
                ("1", "KEPT", 4, "updated"),
                ("2", "MUG", 1, "unchanged"),
                ("3", "MUG", 1, "inserted"),
            ],
        )


def test_merge_does_not_rewrite_unaffected_partitions(spark, old, new, tmp_path):
    target = PartitionedTable(spark, tmp_path, "month")
    target.replace_partitions(old.withColumn("month", month_start("invoice_date")))
    january_files = [file for file in target.read().inputFiles() if "2025-01" in file]
    for _ in range(2):
        upkeep.merge_into_partitions(
            new.withColumn("month", month_start("invoice_date")), target
        )
    assert january_files and set(january_files) < set(target.read().inputFiles())
    assert_rows_equal(
        target.read().groupBy("month", "version").count(),
        [(date(2025, 1, 1), 0, 1), (date(2025, 3, 1), 1, 2), (None, 1, 1)],
    )


def test_ledger_applies_batch_exactly_once_after_failure(
    spark, old, new, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError(
            "Made-up failure between recording a delivery and updating the totals."
        )

    ledger = upkeep.CustomerLedger(spark, tmp_path)
    ledger.seed(
        make_df(spark, "customer_partials", [("17", "France", 5.0, 2, 2.5, 2, START)])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotTable, "replace", fail)
        ledger.add(new, seeded_from=old)
    for _ in range(2):
        ledger.add(new, seeded_from=old)
        assert_rows_equal(
            ledger.read().select("total_spent", "total_orders", "new_lines"),
            [(Decimal(10), 4, 2)],
        )


def test_deduplication_is_idempotent(spark):
    deduplicated_df = deduplicate_with_counts(
        make_transactions_df(
            spark,
            [make_sale("1", "A", day=None), make_sale("1", "A"), make_sale("1", "B")],
        )
    )
    assert_rows_equal(
        deduplicated_df.select("row_id", "invoice_date", "copies_removed"),
        [(1, None, 1), (3, START, 0)],
    )
    assert (
        deduplicate_with_counts(deduplicated_df.drop("copies_removed"))
        .filter("copies_removed > 0")
        .isEmpty()
    )


def test_dashboard_refresh_overwrites_previous_output(spark, small_data, tmp_path):
    dashboard, totals = Dashboard(spark, tmp_path), []
    for _ in range(2):
        dashboard.refresh(
            lambda table: inputs.stored(spark, small_data, table), line_limit=25
        )
        totals.append(dashboard.control_totals().collect())
    assert_rows_equal(*totals)
    assert dashboard.read("bi_transactions").count() == 25


def test_exact_dashboard_deduplicates_replayed_sales(spark, awkward_data, tmp_path):
    dashboard = Dashboard(spark, tmp_path)
    dashboard.refresh_exactly(inputs.stored(spark, awkward_data))
    for name in ("kpis", "country"):
        assert_matches_sql(
            dashboard.read(f"bi_{name}"), load_statement(f"exact_{name}"), awkward_data
        )


def test_star_schema_has_unique_surrogate_keys_and_complete_date_dimension(
    spark, awkward_data, tmp_path
):
    star = StarSchema(spark, tmp_path)
    star.build(inputs.stored(spark, awkward_data))
    surrogate_keys = [f"{name}_key" for name in DIMENSION_KEYS]
    rows = star.read().collect()
    assert_matches_sql(
        star.read().drop(*surrogate_keys),
        load_statement("facts_with_attributes"),
        awkward_data,
    )
    for surrogate_key, natural_key in zip(surrogate_keys, DIMENSION_KEYS.values()):
        key_pairs = {(row[surrogate_key], row[natural_key]) for row in rows}
        assert all(len(set(values)) == len(key_pairs) for values in zip(*key_pairs))
    sale_dates = {row.sale_date for row in rows} - {None}
    assert (
        star.dimensions["date"].read().count()
        == (max(sale_dates) - min(sale_dates)).days + 2
    )


def test_expire_customers_applies_retention_period_and_is_idempotent(spark, tmp_path):
    day_offsets = {
        "gone": -366,
        "edge": -365,
        "undated": None,
        "seen later": -400,
        "Unknown": -400,
    }
    transactions_df = make_transactions_df(
        spark,
        [
            make_sale(customer_id, "A", day=day, customer_id=customer_id)
            for customer_id, day in day_offsets.items()
        ],
    )
    last_purchases = {"gone": None, "seen later": START, "no sign": None}
    customer_rows = [
        {"customer_id": customer_id, "last_purchase_date": ts}
        for customer_id, ts in last_purchases.items()
    ]
    sales_table, customers_table = (
        SnapshotTable(spark, tmp_path / name) for name in ("sales", "customers")
    )
    assert expire_customers(
        transactions_df,
        make_df(spark, "customer_partials", customer_rows),
        sales_table,
        customers_table,
    ) == RetentionResult(1, 1, 1)
    anonymized_df = sales_table.read().filter("invoice_no != customer_id")
    assert_rows_equal(
        anonymized_df.select("invoice_no", "customer_id"), [("gone", "Unknown")]
    )
    assert expire_customers(
        sales_table.read(), customers_table.read(), sales_table, customers_table
    ) == RetentionResult(0, 0, 0)
