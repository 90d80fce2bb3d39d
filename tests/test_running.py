"""Test running totals and exact percentiles against Python reference implementations."""

import random
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.samples import START, make_df, make_raw_line, make_received_lines
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.returns import find_excess_returns
from tillroll.operators.running import (
    compute_exact_percentiles,
    with_global_running_sums,
)
from tillroll.operators.summaries import compute_kpis_per_batch
from tillroll.session import SHUFFLE_SETTING, session_settings


def test_running_totals_carry_across_range_partitions(spark):
    amounts = [random.Random(seed).randint(-9, 99) for seed in range(500)]
    df = make_df(spark, "place INT, amount INT", reversed(list(enumerate(amounts))))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = with_global_running_sums(df, ["place"], {"so_far": F.col("amount")})
        expected = [
            (position, total, sum(amounts))
            for position, total in enumerate(accumulate(amounts))
        ]
        assert_rows_equal(
            totals_df.select("place", "so_far", "so_far_overall"), expected
        )


def test_batch_kpi_task_count_scales_with_input_size(spark):
    lines_df = make_df(
        spark,
        "invoice_lines",
        make_received_lines(make_raw_line(str(i % 900), "A") for i in range(1000)),
    )
    original_shuffle_setting = spark.conf.get(SHUFFLE_SETTING)
    for num_lines, num_sales, num_tasks in ((400, 400, 8), (1000, 900, 20)):
        kpis_df = compute_kpis_per_batch(
            lines_df.filter(F.col("line_id") < num_lines),
            batch_size=2,
            lines_per_task=50,
        )
        assert_rows_equal(
            kpis_df.select("batch_id", "total_transactions"),
            [(batch_id, 2) for batch_id in range(num_sales // 2)],
        )
        assert len(kpis_df.inputFiles()) == num_tasks
    assert spark.conf.get(SHUFFLE_SETTING) == original_shuffle_setting


def test_percentiles_interpolate_across_value_buckets(spark):
    rng = random.Random(4)
    cents_by_key = {None: [5], "two": [1, 900_000], "ties": [7] * 50 + [8]}
    cents_by_key["wide"] = [rng.randint(-500_000, 900_000) for _ in range(400)]
    rows = [
        (key, Decimal(value) / 100)
        for key, values in cents_by_key.items()
        for value in values
    ]
    quantiles = {
        "low": Fraction(0),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    percentiles_df = compute_exact_percentiles(
        make_df(spark, "key STRING, amount DECIMAL(12, 2)", rows),
        ["key"],
        "amount",
        quantiles,
    )
    expected = [
        (key, *(np.percentile(values, [0, 50, 90, 100]) / 100).tolist())
        for key, values in cents_by_key.items()
    ]
    assert_rows_equal(cast_decimals_to_double(percentiles_df), expected)


def test_excess_returns_with_out_of_order_timestamps(spark):
    rng = random.Random(6)
    lookback = timedelta(hours=5)
    events = [
        (
            line_id,
            START
            + timedelta(minutes=30 * (line_id // 8 + rng.choice([0, 0, 0, -4, 3]))),
            "17",
        )
        + (
            rng.choice("AB"),
            rng.randint(1, 90) if line_id % 4 == 0 else rng.randint(1, 3),
        )
        for line_id in range(400)
    ]
    returns = events[::4]
    sales = [event for event in events if event[0] % 4]

    def sum_units_bought(line_id, received_at, _, stock_code, __):
        return sum(
            s[4]
            for s in sales
            if s[0] < line_id
            and s[3] == stock_code
            and received_at - lookback <= s[1] <= received_at
        )

    schema = "line_id BIGINT, received_at TIMESTAMP_NTZ, customer_id STRING, stock_code STRING, units BIGINT"
    assert_rows_equal(
        find_excess_returns(
            make_df(spark, schema, returns), make_df(spark, schema, sales), lookback
        ),
        [
            (*event, sum_units_bought(*event))
            for event in returns
            if event[4] > sum_units_bought(*event)
        ],
    )


def test_hot_key_with_decreasing_timestamps_avoids_join_explosion(spark):
    """Joining 60,000 returns to 60,000 sales on one key would produce 3.6 billion pairs."""
    events_df = spark.range(-7, 119_993).selectExpr(
        "id AS line_id",
        f"TIMESTAMP_NTZ '{START}' - INTERVAL 1 SECOND * id AS received_at",
        "'17' AS customer_id",
        "'A' AS stock_code",
        "1L AS units",
    )
    alerts_df = find_excess_returns(
        events_df.filter("line_id % 2 <> 0"),
        events_df.filter("line_id % 2 = 0"),
        timedelta(days=30),
    )
    assert_rows_equal(alerts_df.groupBy("units_bought").count(), [(0, 60_000)])
