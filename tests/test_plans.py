"""Tests for physical plan properties that results on small datasets wouldn't reveal."""

import re

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_sales
from tillroll.operators.dashboard import build_line_dataset
from tillroll.plans.catalog import QUERIES
from tillroll.plans.inputs import invoice_lines, stored
from tillroll.session import (
    CHECKPOINT_SETTING,
    materialize,
    session_settings,
    ensure_parallelism,
    allocate_work_folder,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_aggregate_uses_column_pruning_and_predicate_pushdown(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["sales_by_hour"](spark, small_data))
    (read_schema,) = re.findall(r"ReadSchema: (\S+)", plan)
    assert "description" not in read_schema and "customer_id" not in read_schema
    assert "Not(StringStartsWith(invoice_no,C))" in plan
    assert plan.count("Exchange") == 2


def test_deduplicates_before_shuffle_and_parses_fields_once(spark, small_data, plan_of):
    plan = plan_of(clean_sales(invoice_lines(spark, small_data)))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "RLIKE" not in after_shuffle and before_shuffle.count("RLIKE(quantity") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["bi_top_products", "bi_top_customers", "exact_top_customers"]
)
def test_top_n_queries_apply_limit_per_partition(spark, small_data, plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(QUERIES[name](spark, small_data))


@pytest.mark.parametrize(
    "name",
    ["match_returns_to_sales", "product_pairs", "price_outliers", "customer_rfm"],
)
def test_queries_use_only_equi_joins(spark, small_data, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop", plan_of(QUERIES[name](spark, small_data))
    )


def test_line_dataset_stops_scanning_at_limit(spark, small_data):
    transactions_df = stored(spark, small_data)
    fail_on_read_df = transactions_df.filter(
        F.assert_true(F.col("row_id").isNull()).isNull()
    )
    build_line_dataset(transactions_df.union(fail_on_read_df), limit=10).write.format(
        "noop"
    ).save(mode="append")


def test_ensure_parallelism_only_repartitions_inputs_with_few_partitions(spark):
    partitioned_df = spark.range(100, numPartitions=9)
    assert ensure_parallelism(partitioned_df, "id") is partitioned_df
    partition_ids_df = (
        ensure_parallelism(spark.range(100, numPartitions=1), "id")
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(5)).inputFiles()
    )
    assert allocate_work_folder(spark, "step") != allocate_work_folder(spark, "step")
