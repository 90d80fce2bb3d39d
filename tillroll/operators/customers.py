"""Customer-level metrics for known customers.

The data can be heavily skewed toward one customer. Line items are therefore aggregated by day or
month before applying window functions, so each window sees at most one row per period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, month_start
from tillroll.functions.money import safe_divide
from tillroll.operators.cleaning import IS_KNOWN_CUSTOMER
from tillroll.operators.dashboard import CUSTOMER_LIMIT, with_sort_order
from tillroll.operators.running import build_value_at_rank_sql, compute_rank_ranges
from tillroll.operators.stored import filter_customer_purchases, get_latest_sale_date
from tillroll.operators.trends import fill_missing_dates
from tillroll.session import materialize

SCORE_BANDS = 5
ACTIVITY_WINDOW_DAYS = {"active_1_day": 1, "active_7_days": 7, "active_30_days": 30}


def get_top_customers(sales: DataFrame, limit: int = CUSTOMER_LIMIT) -> DataFrame:
    """Return the top customers by spend across countries, with invoice-level order counts and values."""
    total_spent = F.sum("total_amount")
    order_count = F.count_distinct("invoice_no")
    totals = (
        sales.filter(IS_KNOWN_CUSTOMER)
        .groupBy("customer_id")
        .agg(
            total_spent.alias("total_spent"),
            F.count("*").alias("line_count"),
            order_count.alias("order_count"),
            safe_divide(total_spent, order_count).alias("avg_order_value"),
            F.sum("quantity").alias("total_units_bought"),
            F.max("invoice_date").alias("last_purchase_date"),
        )
    )
    return with_sort_order(totals, [F.desc("total_spent"), F.asc("customer_id")], limit)


def compute_rfm_metrics(transactions: DataFrame) -> DataFrame:
    """Compute each customer's recency (as of the dataset's latest sale date), order count and spend."""
    totals = materialize(
        filter_customer_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("sale_date"),
            F.count_distinct("invoice_no").alias("frequency"),
            F.sum("total_amount").alias("monetary"),
        )
    )
    recency = F.datediff(get_latest_sale_date(totals), "sale_date")
    return totals.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def compute_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the share of customers with a strictly worse value.

    At least k/5 of n customers are worse if and only if a value exceeds the one at rank
    ceil(k * n / 5). Four thresholds per metric thus determine all scores without a global ranking.
    """
    customers = compute_rfm_metrics(transactions)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    threshold_exprs = (
        F.expr(
            build_value_at_rank_sql("merit", f"(size * {band} - 1) DIV {SCORE_BANDS}")
        )
        for band in range(1, SCORE_BANDS)
    )
    thresholds_df = (
        compute_rank_ranges(unpivoted, ["score"], "merit")
        .groupBy("score")
        .agg(F.array(*threshold_exprs))
    )
    thresholds = dict(thresholds_df.collect())

    def compute_score(name: str) -> Column:
        exceeded_flags = (
            (metrics[name] > threshold).cast("int")
            for threshold in thresholds.get(name, [])
        )
        return sum(exceeded_flags, F.lit(1))

    return customers.withColumns({name: compute_score(name) for name in metrics})


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    customer_months = (
        filter_customer_purchases(transactions)
        .groupBy("customer_id", month_start("sale_date").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_age = month_index("month") - month_index("cohort_month")
    cohorts = customer_months.groupBy(
        "cohort_month", cohort_age.alias("months_since")
    ).agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
    )


def _get_purchase_days(purchases: DataFrame) -> DataFrame:
    """Return each customer's distinct purchase dates, with the `gap` in days since the previous one."""
    previous_date = F.lag("sale_date").over(
        Window.partitionBy("customer_id").orderBy("sale_date")
    )
    purchase_days = purchases.select("customer_id", "sale_date").distinct()
    return purchase_days.withColumn("gap", F.datediff("sale_date", previous_date))


def count_rolling_active_customers(transactions: DataFrame) -> DataFrame:
    """Count new customers and rolling 1-, 7- and 30-day active customers for each calendar day.

    Each purchase day emits +1 once the customer's previous purchase is outside the window, and -1
    when it leaves the window itself. Running sums of these deltas give exact distinct counts.
    """
    purchases = filter_customer_purchases(transactions)
    gap, buyer_count = F.col("gap"), F.col("count")
    gap_counts = _get_purchase_days(purchases).groupBy("sale_date", gap).count()

    def make_delta(metric: str, offset_days: Column | int, change: Column) -> Column:
        day = F.date_add("sale_date", offset_days)
        return F.struct(
            F.lit(metric).alias("figure"), day.alias("day"), change.alias("change")
        )

    deltas = [
        make_delta("new_customers", 0, F.when(gap.isNull(), buyer_count).otherwise(0))
    ]
    for metric, days in ACTIVITY_WINDOW_DAYS.items():
        deltas += [
            make_delta(metric, F.greatest(days - gap, F.lit(0)), buyer_count),
            make_delta(metric, days, -buyer_count),
        ]
    delta_sums = (
        F.sum(F.when(F.col("figure") == metric, F.col("change")).otherwise(0)).alias(
            metric
        )
        for metric in ("new_customers", *ACTIVITY_WINDOW_DAYS)
    )
    daily = (
        gap_counts.select(F.inline(F.array(*deltas)))
        .groupBy(F.col("day").alias("sale_date"))
        .agg(*delta_sums)
    )
    running_window = Window.orderBy("sale_date")
    return (
        fill_missing_dates(daily, [])
        .withColumns(
            {
                metric: F.sum(metric).over(running_window)
                for metric in ACTIVITY_WINDOW_DAYS
            }
        )
        .filter(F.col("sale_date") <= get_latest_sale_date(purchases))
    )


def compute_repurchase_intervals(transactions: DataFrame) -> DataFrame:
    """Summarize purchase gaps per repeat customer; overdue means inactive for over twice the median gap."""
    purchases = filter_customer_purchases(transactions)
    interval_stats = (
        _get_purchase_days(purchases)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("sale_date").alias("last_day"),
        )
        .filter(F.col("purchase_days") > 1)
    )
    return (
        interval_stats.withColumn(
            "days_since_last", F.datediff(get_latest_sale_date(purchases), "last_day")
        )
        .withColumn("overdue", F.col("days_since_last") > 2 * F.col("median_gap_days"))
        .drop("last_day")
    )


def build_country_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a customer bought from one country.

    Each day uses the country with the most line items, with ties broken by code point order.
    `valid_to` is the day before the next period starts, or null for the current period.
    """
    country = F.col("country")
    date_window = Window.partitionBy("customer_id").orderBy("sale_date")
    next_start = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("period_no")
    )
    return (
        filter_customer_purchases(transactions)
        .filter(country != "")
        .groupBy("customer_id", "sale_date", country)
        .count()
        .groupBy("customer_id", "sale_date")
        .agg(F.min_by(country, F.struct(-F.col("count"), country)).alias("country"))
        .withColumn("moved", ~country.eqNullSafe(F.lag(country).over(date_window)))
        .withColumn("period_no", F.count_if("moved").over(date_window))
        .groupBy("customer_id", "period_no", country)
        .agg(
            F.count("*").alias("purchase_days"), F.min("sale_date").alias("valid_from")
        )
        .withColumn("valid_to", F.date_sub(next_start, 1))
    )
