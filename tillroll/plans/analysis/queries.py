"""Queries over all stored transactions, including duplicates from replayed batches."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators import baskets, customers, estimates, orders, products, trends
from tillroll.plans.inputs import stored


def order_values_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact order counts and the mean, median and 90th percentile order value per country."""
    return cast_decimals_to_double(
        orders.compute_order_values_by_country(stored(spark, data_dir))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts per country."""
    return cast_decimals_to_double(
        estimates.estimate_amount_quantiles(stored(spark, data_dir))
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and exact distinct counts by country, month and weekday, with all subtotals."""
    return cast_decimals_to_double(trends.build_sales_cube(stored(spark, data_dir)))


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense weekday-by-hour grid of sales metrics for a heatmap."""
    return cast_decimals_to_double(
        trends.build_weekday_hour_grid(stored(spark, data_dir))
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and year-to-date revenue per country, with month-over-month and year-over-year ratios."""
    return cast_decimals_to_double(
        trends.compute_monthly_growth(stored(spark, data_dir))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's monthly revenue change into price, volume, and gained and lost products."""
    return trends.compute_revenue_bridge(stored(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per country, with a 7-day moving average and a running total."""
    return cast_decimals_to_double(
        trends.compute_daily_revenue_trend(stored(spark, data_dir))
    )


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a canonical name and typical price per stock code, since descriptions vary across lines."""
    return products.build_product_catalog(stored(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share."""
    return cast_decimals_to_double(
        products.compute_abc_classes(stored(spark, data_dir))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced above three times, or below a third of, the product's median price."""
    return products.price_outliers(stored(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each known customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        customers.compute_rfm_scores(stored(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retained customers and revenue for each cohort, defined by first-purchase month."""
    return cast_decimals_to_double(
        customers.compute_cohort_retention(stored(spark, data_dir))
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 30-day active customer counts, plus new customer counts."""
    return customers.count_rolling_active_customers(stored(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's repurchase intervals and whether their next purchase is overdue."""
    return customers.compute_repurchase_intervals(stored(spark, data_dir))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's country history, with one row per period of purchases from the same country."""
    return customers.build_country_history(stored(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five baskets, with confidence and lift."""
    return baskets.product_pairs(baskets.Baskets(stored(spark, data_dir)))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five products that occur in at least five baskets and 0.2% of all baskets."""
    return baskets.find_frequent_itemsets(baskets.Baskets(stored(spark, data_dir)))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: the connected components of the co-purchase graph."""
    return baskets.find_product_families(baskets.Baskets(stored(spark, data_dir)))
