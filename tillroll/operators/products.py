"""Product-level metrics."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import safe_divide
from tillroll.operators.keys import get_top_n_per_key
from tillroll.operators.running import (
    compute_exact_percentiles,
    with_global_running_sums,
)
from tillroll.session import materialize

# A product qualifies for a class if higher-ranked products make up less than this percentage of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def build_product_catalog(transactions: DataFrame) -> DataFrame:
    """Return each stock code's most frequent description and price (lowest on ties) and sale date range."""
    product = F.col("stock_code")
    name = F.col("description")
    price = F.col("unit_price")
    # Count lines by description and by price in one pass; each grouping set leaves the other column null.
    value_counts = transactions.groupingSets(
        [[product, name], [product, price]], product, name, price
    ).agg(
        (F.grouping(name) == 0).alias("counts_names"),
        F.count("*").alias("lines"),
        F.min("invoice_date").alias("first_sold"),
        F.max("invoice_date").alias("last_sold"),
    )
    line_count, has_name = F.col("lines"), name != ""
    return value_counts.groupBy(product).agg(
        F.min_by(name, F.when(has_name, F.struct(-line_count, name))).alias(
            "description"
        ),
        F.count_if(has_name).alias("description_count"),
        F.min_by(price, F.when(price > 0, F.struct(-line_count, price))).alias(
            "usual_price"
        ),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
        F.sum(F.when(F.col("counts_names"), line_count)).alias("line_count"),
    )


def get_best_sellers(totals: DataFrame, key_cols: list[str], limit: int) -> DataFrame:
    """Return the top `limit` products by `revenue` per key, breaking ties by stock code."""
    return get_top_n_per_key(totals, key_cols, [F.desc("revenue"), "stock_code"], limit)


def get_top_products_per_country(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return each country's top products by revenue, with their share of the country total."""
    totals = materialize(
        sales.groupBy("country", "stock_code").agg(
            F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units")
        )
    )
    country_totals = totals.groupBy(F.col("country").alias("market")).agg(
        F.sum("revenue").alias("whole")
    )
    return (
        get_best_sellers(totals, ["country"], limit)
        .join(country_totals, F.equal_null("country", "market"))
        .withColumn("revenue_share", safe_divide("revenue", "whole"))
        .select("country", "stock_code", "rank_no", "revenue", "units", "revenue_share")
    )


def compute_abc_classes(transactions: DataFrame) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C by cumulative revenue share."""
    revenue = F.col("revenue")
    products = (
        transactions.filter(F.col("total_amount") > 0)
        .groupBy("stock_code")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    ranked = with_global_running_sums(
        products,
        [revenue.desc(), "stock_code"],
        {"rank_no": F.lit(1), "so_far": revenue},
    )
    scaled_prior_revenue = (F.col("so_far") - revenue) * 100
    total_revenue = F.col("so_far_overall")
    return ranked.select(
        "stock_code",
        revenue,
        "rank_no",
        safe_divide("so_far", total_revenue).alias("cumulative_share"),
        F.when(scaled_prior_revenue < total_revenue * CLASS_A_PERCENT, "A")
        .when(scaled_prior_revenue < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def price_outliers(transactions: DataFrame, factor: int = 3) -> DataFrame:
    """Find line items priced more than `factor` times above or below their product's exact median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    priced_lines = transactions.filter(price > 0)
    medians = compute_exact_percentiles(
        priced_lines, ["stock_code"], "unit_price", {"median_price": Fraction(1, 2)}
    )
    return (
        priced_lines.join(materialize(medians), "stock_code")
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "row_id",
            "invoice_no",
            "stock_code",
            price,
            median.cast("double"),
            safe_divide(price, median).alias("price_ratio"),
        )
    )
