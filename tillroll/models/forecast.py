"""Daily revenue forecast by country.

Individual countries are too noisy to model, so total revenue is forecast and then allocated by each
country's long-run share. The total is recent level x weekday factor x last year's seasonal factor.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import safe_divide
from tillroll.operators.stored import get_latest_sale_date
from tillroll.operators.trends import compute_daily_revenue
from tillroll.session import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 28
LEVEL_DAYS = 28
SHARE_DAYS = 182
# Use whole weeks so weekdays align. Seasonality is estimated over a centred five-week window.
YEAR_DAYS = 364
SEASON_RADIUS_DAYS = 17
# One year of history gives a noisy estimate, so damp the seasonal ratio by taking its square root.
SEASON_DAMPING = 0.5


@dataclass(frozen=True)
class ForecastMetrics:
    """Root mean squared errors over all countries and held-out days."""

    forecast_error: float | None
    baseline_error: float | None


def forecast_total(history: Mapping[int, float]) -> list[float]:
    """Forecast total revenue for days 1 to 28 from history up to day 0. Missing days count as zero revenue."""
    first_day = min(history, default=0)

    def mean_revenue(days: range) -> float:
        revenues = [history.get(day, 0.0) for day in days if day >= first_day]
        return max(fmean(revenues), 0.0) if revenues else 0.0

    def revenue_ratio(days: range, reference_days: range) -> float:
        return (
            mean_revenue(days) / mean_revenue(reference_days)
            if mean_revenue(reference_days) and days[-1] >= first_day
            else 1.0
        )

    recent_days = range(1 - LEVEL_DAYS, 1)
    trailing_year = range(1 - YEAR_DAYS, 1)
    recent_days_last_year = range(
        recent_days.start - YEAR_DAYS, recent_days.stop - YEAR_DAYS
    )

    def forecast_day(day: int) -> float:
        day_last_year = day - YEAR_DAYS
        weekday_factor = revenue_ratio(trailing_year[(day - 1) % 7 :: 7], trailing_year)
        seasonal_ratio = revenue_ratio(
            range(
                day_last_year - SEASON_RADIUS_DAYS,
                day_last_year + SEASON_RADIUS_DAYS + 1,
            ),
            recent_days_last_year,
        )
        seasonal_factor = (
            seasonal_ratio**SEASON_DAMPING
            if first_day <= recent_days_last_year.start
            else 1.0
        )
        return mean_revenue(recent_days) * weekday_factor * seasonal_factor

    return [forecast_day(day) for day in range(1, HORIZON_DAYS + 1)]


def backtest(transactions: DataFrame) -> tuple[DataFrame, ForecastMetrics]:
    """Forecast the last four weeks from earlier data and compare with actual revenue and a flat baseline."""
    daily_revenue = materialize(
        compute_daily_revenue(transactions.filter(F.col("country").isNotNull()))
    )
    last_training_day = F.date_sub(get_latest_sale_date(daily_revenue), HORIZON_DAYS)
    day, revenue = F.col("day"), F.col("revenue")
    daily_revenue = daily_revenue.withColumn(
        "day", F.datediff("sale_date", last_training_day)
    )
    training = daily_revenue.filter(day <= 0)

    def sum_recent_revenue(window_days: int) -> Column:
        return F.sum(F.when(day > -window_days, revenue).otherwise(0))

    # At most 399 daily totals are collected to the driver.
    daily_totals = (
        training.filter(day > -(YEAR_DAYS + LEVEL_DAYS + 7))
        .groupBy(day)
        .agg(F.sum(revenue).cast("double"))
    )
    total_forecast = forecast_total(dict(daily_totals.collect()))
    country_stats = training.groupBy("country").agg(
        safe_divide(sum_recent_revenue(LEVEL_DAYS), F.lit(LEVEL_DAYS)).alias(
            "baseline_revenue"
        ),
        F.greatest(sum_recent_revenue(SHARE_DAYS), F.lit(0)).alias("weight"),
    )
    country_share = F.zeroifnull(
        safe_divide("weight", country_stats.agg(F.sum("weight")).scalar())
    )
    result = materialize(
        country_stats.select(
            "*", F.posexplode(F.lit(total_forecast)).alias("step", "total")
        )
        .withColumn("day", F.col("step") + 1)
        .join(
            daily_revenue.filter(day > 0).select("country", day, revenue),
            ["country", "day"],
            "left",
        )
        .select(
            "country",
            F.date_add(last_training_day, day).alias("sale_date"),
            F.zeroifnull(revenue).cast("double").alias("actual_revenue"),
            "baseline_revenue",
            (F.col("total") * country_share).alias("forecast_revenue"),
        )
    )
    rmse_exprs = (
        F.sqrt(F.avg((F.col(name) - F.col("actual_revenue")) ** 2))
        for name in ("forecast_revenue", "baseline_revenue")
    )
    metrics = ForecastMetrics(*result.agg(*rmse_exprs).first())
    log.info("Revenue forecast on the last %d days: %s", HORIZON_DAYS, metrics)
    return result, metrics
