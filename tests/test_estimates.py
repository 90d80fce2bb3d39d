"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict

from tests.comparing import assert_rows_equal, connect_duckdb
from tests.samples import make_df, make_sale, make_transactions_df
from tillroll.functions.sketches import estimate_distinct_count
from tillroll.operators import estimates, summaries
from tillroll.plans.catalog import QUERIES
from tillroll.plans.statements import load_statement


def assert_close_counts(actual, expected, num_approx_cols: int):
    """Assert that the last `num_approx_cols` columns are within max(5%, 2) and the rest match exactly."""
    actual, expected = actual.collect(), expected.fetchall()
    assert_rows_equal(
        [row[:-num_approx_cols] for row in actual],
        [row[:-num_approx_cols] for row in expected],
    )
    for row, expected_row in zip(
        *(
            sorted(rows, key=lambda row: repr(row[:-num_approx_cols]))
            for rows in (actual, expected)
        )
    ):
        for approx_count, count in zip(
            row[-num_approx_cols:], expected_row[-num_approx_cols:]
        ):
            assert abs(approx_count - count) <= max(
                0.05 * count, 2
            ), f"{row} is far from {expected_row}"


def test_product_reach(spark, medium_data):
    exact_sql = f"""
        SELECT stock_code, count(*), sum(total_amount::DECIMAL(38, 2))::DOUBLE,
               count(DISTINCT customer_id), count(DISTINCT country)
        FROM ({load_statement("clean_transactions")}) GROUP BY stock_code"""
    assert_close_counts(
        QUERIES["approx_product_reach"](spark, medium_data),
        connect_duckdb(medium_data).sql(exact_sql),
        2,
    )


def test_customer_sketches_roll_up(spark, medium_data):
    exact_sql = """
        SELECT grouping(country, month), country, month, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month FROM stored_transactions)
        GROUP BY CUBE (country, month)"""
    assert_close_counts(
        QUERIES["sketch_customer_rollup"](spark, medium_data),
        connect_duckdb(medium_data).sql(exact_sql),
        1,
    )


def test_customer_is_counted_once_across_loads(spark):
    sales = make_transactions_df(
        spark, [make_sale("1", "A", day=day, country=None) for day in range(9)]
    )
    sketches_df = summaries.build_load_sketches(
        sales.withColumn("inserted_at", sales.invoice_date)
    )
    assert_rows_equal(
        summaries.roll_up_sketches(sketches_df).select(
            "line_count", "approx_customers"
        ),
        [(9, 1)] * 4,
    )


def test_distinct_estimate_counts_empty_strings_ignores_nulls_and_scales(spark):
    names_df = make_df(spark, "name STRING", [("",), (None,), ("a",), ("a",)])
    assert names_df.agg(estimate_distinct_count("name")).first()[0] == 2
    assert (
        abs(
            spark.range(300_000).agg(estimate_distinct_count("id")).first()[0] - 300_000
        )
        < 9_000
    )


def test_quantiles_are_within_rank_error(spark, large_data):
    amounts = defaultdict(list)
    positive_amounts_sql = "SELECT country, total_amount::DOUBLE FROM stored_transactions WHERE total_amount > 0 ORDER BY 2"
    for country, amount in (
        connect_duckdb(large_data).sql(positive_amounts_sql).fetchall()
    ):
        amounts[country].append(amount)
    for row in QUERIES["approx_amount_quantiles"](spark, large_data).collect():
        sorted_amounts = amounts.pop(row.country)
        assert (row.line_count, row.min_amount, row.max_amount) == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        for name, quantile in estimates.QUANTILES.items():
            ranks = (
                rank
                for rank, amount in enumerate(sorted_amounts, 1)
                if amount == row[name]
            )
            assert (
                min(abs(rank - quantile * len(sorted_amounts)) for rank in ranks)
                <= len(sorted_amounts) / 1000 + 1
            )
    assert not amounts


def assert_frequent(actual_df, values_by_field: dict[str, list]):
    approx_counts = {
        (row.field_name, row.field_value): row.approx_lines
        for row in actual_df.collect()
    }
    for name, values in values_by_field.items():
        for value, count in Counter(
            value for value in values if value is not None
        ).items():
            approx_count = approx_counts.pop((name, value), None)
            if approx_count is None:
                assert count < 0.002 * len(values)
            else:
                assert count >= 0.001 * len(values) >= abs(approx_count - count)
    assert not approx_counts


def test_frequent_keys_in_invoice_lines(spark, medium_data):
    customers, codes = zip(
        *connect_duckdb(medium_data)
        .sql("SELECT customer_id, stock_code FROM invoice_lines")
        .fetchall()
    )
    actual_df = QUERIES["approx_frequent_keys"](spark, medium_data)
    assert_frequent(actual_df, {"customer_id": customers, "stock_code": codes})


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 500 = 0 THEN '' WHEN id % 1100 = 1 THEN 'rare' WHEN id % 3 > 0 THEN string(id) END"
    df = spark.range(200_000, numPartitions=7).selectExpr(f"{code_expr} AS code")
    assert_frequent(
        estimates.find_frequent_values(df, ["code"]),
        {"code": [row.code for row in df.collect()]},
    )
