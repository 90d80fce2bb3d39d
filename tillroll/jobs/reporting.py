"""Publish the dashboard datasets."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import HIGH_PRECISION_DECIMAL
from tillroll.operators import marts
from tillroll.operators.dashboard import DATASETS, LINES_DATASET, build_line_dataset
from tillroll.operators.stored import with_calendar_fields, deduplicate_transactions
from tillroll.session import run_concurrently
from tillroll.sources.tables import SnapshotTable


class Dashboard:
    """The eight published datasets. Readers see a dataset's previous snapshot until its refresh completes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        names = (LINES_DATASET, *(dataset.name for dataset in DATASETS))
        self._tables = {name: SnapshotTable(spark, f"{path}/{name}") for name in names}

    def refresh(
        self, read_table: Callable[[str], DataFrame], line_limit: int | None = None
    ) -> None:
        """Rebuild all datasets from the eight warehouse tables, loaded by name with `read_table`."""
        dataset_dfs = {
            LINES_DATASET: build_line_dataset(
                read_table(marts.TRANSACTIONS_TABLE), line_limit
            )
        }
        for dataset in DATASETS:
            dataset_dfs[dataset.name] = dataset.from_partials(
                read_table(dataset.mart.table)
            )
        self._publish(dataset_dfs)

    def refresh_exactly(
        self, transactions_df: DataFrame, line_limit: int | None = None
    ) -> None:
        """Rebuild all datasets from deduplicated transactions, with exact means and distinct counts."""
        sales_df = deduplicate_transactions(transactions_df)
        dataset_dfs = {
            dataset.name: dataset.from_sales(with_calendar_fields(sales_df))
            for dataset in DATASETS
        }
        self._publish(
            {LINES_DATASET: build_line_dataset(sales_df, line_limit), **dataset_dfs}
        )

    def _publish(self, dataset_dfs: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            lambda name: self._tables[name].replace(dataset_dfs[name]),
            dataset_dfs,
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest published snapshot of a dataset."""
        return self._tables[name].read()

    def control_totals(self) -> DataFrame:
        """Return row count and revenue per dataset. The line dataset is a subset, so its revenue is null."""
        revenue_cols = {LINES_DATASET: F.lit(None)} | {
            dataset.name: F.col(dataset.mart.column_of(marts.REVENUE))
            for dataset in DATASETS
        }
        totals_dfs = (
            self.read(name).agg(
                F.lit(name).alias("dataset"),
                F.count("*").alias("row_count"),
                F.sum(revenue_col.cast(HIGH_PRECISION_DECIMAL))
                .cast("double")
                .alias("revenue"),
            )
            for name, revenue_col in revenue_cols.items()
        )
        return reduce(DataFrame.unionByName, totals_dfs)
