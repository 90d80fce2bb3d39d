"""Revenue trends over time.

Line items are always aggregated per period first. Window functions then run on one row per day or
month, so window size depends on the date range rather than on sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    calendar_fields,
    explode_date_range,
    month_index,
    month_start,
)
from tillroll.functions.money import safe_divide
from tillroll.operators.stored import filter_dated_rows

_BRIDGE_AMOUNT_TYPE = "decimal(24, 2)"


def build_sales_cube(transactions: DataFrame) -> DataFrame:
    """Build a cube of revenue and line, order and customer counts over country, month and weekday.

    `rollup_level` is a bitmask of the rolled-up dimensions: 4 for country, 2 for month and 1 for weekday.
    """
    dimensions = ["country", "month_start", "day_of_week"]
    # Pre-aggregate lines to orders, because the cube replicates its input for each grouping set.
    orders = transactions.groupBy(
        "country",
        month_start("invoice_date").alias("month_start"),
        F.dayofweek("invoice_date").alias("day_of_week"),
        "invoice_no",
        "customer_id",
    ).agg(F.sum("total_amount").alias("revenue"), F.count("*").alias("lines"))
    cube = orders.cube(dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("line_count"),
        F.count_distinct("invoice_no").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    return cube.select("rollup_level", *cube.drop("rollup_level").columns)


def build_weekday_hour_grid(transactions: DataFrame) -> DataFrame:
    """Aggregate sales for each of the 168 hours of the week, zero-filling hours with no sales."""
    metrics = {
        "revenue": F.sum("total_amount"),
        "line_count": F.count("*"),
        "order_count": F.count_distinct("invoice_no"),
    }
    grid_key = ["day_of_week", "hour_of_day"]
    hourly_sales = (
        filter_dated_rows(transactions)
        .withColumns(calendar_fields("invoice_date"))
        .groupBy(grid_key)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    grid = transactions.sparkSession.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias("day_of_week"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"),
    )
    return (
        grid.join(hourly_sales, grid_key, "left")
        .withColumns({name: F.zeroifnull(name) for name in metrics})
        .withColumn(
            "revenue_share",
            safe_divide("revenue", F.sum("revenue").over(Window.partitionBy())),
        )
    )


def compute_monthly_growth(transactions: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per country, with month-over-month and year-over-year ratios."""
    monthly_revenue = (
        filter_dated_rows(transactions)
        .groupBy("country", month_start("sale_date").alias("month_start"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    month_window = Window.partitionBy("country").orderBy(month_index("month_start"))
    previous_month_revenue = F.sum("revenue").over(month_window.rangeBetween(-1, -1))
    previous_year_revenue = F.sum("revenue").over(month_window.rangeBetween(-12, -12))
    ytd_window = Window.partitionBy("country", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly_revenue.withColumns(
        {
            "previous_month_revenue": previous_month_revenue,
            "previous_year_revenue": previous_year_revenue,
        }
    ).withColumns(
        {
            "month_ratio": safe_divide("revenue", "previous_month_revenue"),
            "year_ratio": safe_divide("revenue", "previous_year_revenue"),
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    )


def compute_daily_revenue(transactions: DataFrame) -> DataFrame:
    """Compute revenue and line count per country and sale date."""
    return (
        filter_dated_rows(transactions)
        .groupBy("country", "sale_date")
        .agg(F.sum("total_amount").alias("revenue"), F.count("*").alias("line_count"))
    )


def fill_missing_dates(daily_metrics: DataFrame, key_columns: list[str]) -> DataFrame:
    """Add a zero-filled row for each missing `sale_date` between a key's first and last dates."""
    metric_columns = daily_metrics.drop(*key_columns, "sale_date").columns
    next_sale_date = F.lead("sale_date").over(
        Window.partitionBy(*key_columns).orderBy("sale_date")
    )
    date_ranges = daily_metrics.withColumns(
        {
            "since": F.col("sale_date"),
            "until": F.coalesce(F.date_sub(next_sale_date, 1), "sale_date"),
        }
    )
    is_original_row = F.col("sale_date") == F.col("since")
    return date_ranges.withColumn(
        "sale_date", explode_date_range("since", "until")
    ).select(
        *key_columns,
        "sale_date",
        *(
            F.when(is_original_row, F.col(name)).otherwise(0).alias(name)
            for name in metric_columns
        ),
    )


def compute_daily_revenue_trend(transactions: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per country, with a 7-day moving average and a running total."""
    running_window = Window.partitionBy("country").orderBy("sale_date")
    seven_day_window = running_window.rowsBetween(-6, 0)
    return fill_missing_dates(
        compute_daily_revenue(transactions), ["country"]
    ).withColumns(
        {
            "avg_7_days": safe_divide(
                F.sum("revenue").over(seven_day_window),
                F.count("*").over(seven_day_window),
            ),
            "running_revenue": F.sum("revenue").over(running_window),
        }
    )


def compute_revenue_bridge(transactions: DataFrame) -> DataFrame:
    """Decompose each country's month-over-month revenue change into its drivers.

    Products sold in only one of the two months count as gained or lost. For the others, the volume effect
    is the change in units times the previous month's average price, and the price effect is the residual.
    """
    sales = (
        filter_dated_rows(transactions)
        .filter("quantity > 0")
        .withColumn("sold_in", month_start("sale_date"))
    )
    monthly_sales = sales.groupBy("country", "stock_code", "sold_in").agg(
        F.sum("total_amount").alias("amount"), F.sum("quantity").alias("units")
    )
    # Emit each month twice: as the current period (lag 0) and as the next month's baseline (lag 1).
    product_changes = (
        monthly_sales.withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(
            "country", "stock_code", F.add_months("sold_in", "lag").alias("month_start")
        )
        .agg(
            *(
                F.expr(f"sum(IF(lag = 0, {name}, NULL)) AS {name}")
                for name in ("amount", "units")
            ),
            *(
                F.expr(f"sum(IF(lag = 1, {name}, NULL)) AS old_{name}")
                for name in ("amount", "units")
            ),
        )
        .filter(F.col("month_start") <= sales.agg(F.max("sold_in")).scalar())
        .withColumn(
            "cents",
            F.expr("CAST(old_amount * 100 AS DECIMAL(20, 0)) * (units - old_units)"),
        )
        .withColumn("rest", F.expr("cents % old_units"))
    )
    # Use integer arithmetic to round only once; decimal division would cause double rounding.
    volume_effect_sql = "((cents - rest) / old_units + IF(2 * abs(rest) >= old_units, int(sign(rest)), 0)) / 100"
    metrics = {
        "previous_revenue": "old_amount",
        "revenue": "amount",
        "gained_revenue": "IF(old_units IS NULL, amount, 0)",
        "lost_revenue": "IF(units IS NULL, old_amount, 0)",
        "volume_effect": volume_effect_sql,
    }
    bridge = product_changes.groupBy("country", "month_start").agg(
        *(
            F.expr(f"zeroifnull(sum({expr}))").cast(_BRIDGE_AMOUNT_TYPE).alias(name)
            for name, expr in metrics.items()
        )
    )
    price_effect = F.expr(
        "revenue - previous_revenue - gained_revenue - volume_effect + lost_revenue"
    )
    return bridge.withColumn("price_effect", price_effect.cast(_BRIDGE_AMOUNT_TYPE))
