"""Model stored sales as a fact table with four dimensions, so that a filter applies to every measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import explode_date_range
from tillroll.operators.keys import get_first_per_key, build_null_safe_condition
from tillroll.operators.stored import deduplicate_transactions
from tillroll.session import run_concurrently
from tillroll.sources.scratch import Scratch
from tillroll.sources.tables import SnapshotTable

MEASURES = ("row_id", "invoice_no", "quantity", "total_amount")
# Dimension name -> natural key column. The surrogate key column is `<dimension>_key`.
DIMENSION_KEYS = {
    "product": "stock_code",
    "customer": "customer_id",
    "country": "country",
    "date": "sale_date",
}


class StarSchema:
    """A fact table and four dimensions under `path`. Each build writes them with one version, facts last."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.facts = SnapshotTable(spark, f"{path}/fact_sales")
        self.dimensions = {
            name: SnapshotTable(spark, f"{path}/dim_{name}") for name in DIMENSION_KEYS
        }

    def build(self, transactions_df: DataFrame) -> None:
        """Build from the first stored row per business key. Facts are published only if all key checks pass."""
        version = (
            max(
                table.last_number() for table in (self.facts, *self.dimensions.values())
            )
            + 1
        )
        with Scratch(self.spark) as scratch:
            sales_df = scratch.table(
                deduplicate_transactions(transactions_df).withColumn(
                    "sale_date", F.to_date("invoice_date")
                )
            )
            dim_dfs = _build_dimensions(sales_df)

            def write_dimension(name: str) -> DataFrame:
                keyed_df = dim_dfs[name].select(
                    F.monotonically_increasing_id().alias(f"{name}_key"), "*"
                )
                self.dimensions[name].replace(keyed_df, version)
                return _validate_dimension(self.dimensions[name].read(), name)

            fact_df = sales_df.select(*MEASURES, *DIMENSION_KEYS.values())
            for name, dim_df in zip(
                DIMENSION_KEYS,
                run_concurrently(self.spark, write_dimension, DIMENSION_KEYS),
            ):
                fact_df = fact_df.join(
                    dim_df,
                    build_null_safe_condition(fact_df, dim_df, [DIMENSION_KEYS[name]]),
                    "left",
                )
            fact_df = scratch.table(
                fact_df.select(*MEASURES, *(f"{name}_key" for name in DIMENSION_KEYS))
            )
            if not fact_df.filter(
                " OR ".join(f"{name}_key IS NULL" for name in DIMENSION_KEYS)
            ).isEmpty():
                raise RuntimeError("Some facts lack a member in a dimension.")
            self.facts.replace(fact_df, version)

    def read(self) -> DataFrame:
        """Return the fact table joined to all four dimensions from the same build."""
        next_version = self.facts.last_number() + 1
        df = self.facts.read(before=next_version)
        columns = list(MEASURES)
        for name, table in self.dimensions.items():
            df = df.join(table.read(before=next_version), f"{name}_key")
            columns += table.schema.names
        return df.select(columns)


def _build_dimensions(sales_df: DataFrame) -> dict[str, DataFrame]:
    name_counts_df = sales_df.groupBy(
        "stock_code", F.nullif("description", F.lit("")).alias("product_name")
    ).count()
    date_range_df = sales_df.agg(
        F.min("sale_date").alias("since"), F.max("sale_date").alias("until")
    )
    # The date dimension covers every day in the range, plus a null date for undated sales.
    dates_df = date_range_df.select(
        explode_date_range("since", "until").alias("sale_date")
    ).union(date_range_df.selectExpr("date(NULL)"))
    frequency_order = (F.isnull("product_name"), F.desc("count"), "product_name")
    return {
        "product": get_first_per_key(
            name_counts_df, ["stock_code"], *frequency_order
        ).drop("count"),
        "customer": sales_df.groupBy("customer_id").agg(
            F.min("invoice_date").alias("first_purchase")
        ),
        "country": sales_df.select("country").distinct(),
        "date": dates_df.withColumn("day_of_week", F.dayofweek("sale_date")),
    }


def _validate_dimension(dim_df: DataFrame, name: str) -> DataFrame:
    counts_df = dim_df.selectExpr(
        "count(*)",
        f"count(DISTINCT {name}_key)",
        f"count(DISTINCT struct({DIMENSION_KEYS[name]}))",
    )
    if len(set(counts_df.first())) > 1:
        raise RuntimeError(f"The {name} dimension repeats a key or a member.")
    return dim_df
