"""Late-data analysis: what a stream would miss with each watermark delay or deduplication state TTL."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import safe_divide
from tillroll.operators.cleaning import HAS_KEY
from tillroll.schemas import LINE_KEY

# Lateness thresholds to compare, from zero to 30 days.
WAIT_HOURS = (0, 1, 6, 24, 72, 168, 720)


def summarize_late_sales(
    sales: DataFrame, threshold_hours: Sequence[int] = WAIT_HOURS
) -> DataFrame:
    """Return the count and revenue of dated sales whose arrival delay exceeds each threshold."""
    delays = sales.filter("invoice_date IS NOT NULL").withColumn(
        "delay", F.expr("received_at - invoice_date")
    )
    return _sum_late_by_threshold(
        delays, threshold_hours, {"sales": F.lit(1), "revenue": F.col("total_amount")}
    )


def summarize_late_duplicates(
    lines: DataFrame, threshold_hours: Sequence[int] = WAIT_HOURS
) -> DataFrame:
    """Count duplicate business keys whose time from first to last arrival exceeds each threshold."""
    delays = (
        lines.filter(HAS_KEY)
        .groupBy(LINE_KEY)
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("max(received_at) - min(received_at) AS delay"),
        )
        .filter("lines > 1")
    )
    return _sum_late_by_threshold(delays, threshold_hours, {"keys": F.lit(1)})


def _sum_late_by_threshold(
    df: DataFrame, threshold_hours: Sequence[int], metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute each metric's sum and share over rows whose `delay` exceeds each threshold, in one pass."""

    def aggregate_late(hours: int) -> Column:
        fields = [F.lit(hours).alias("wait_hours")]
        for name, metric in metrics.items():
            total = F.zeroifnull(
                F.sum(F.when(F.col("delay") > F.lit(timedelta(hours=hours)), metric))
            )
            fields += [
                total.alias(f"missed_{name}"),
                safe_divide(total, F.sum(metric)).alias(f"{name}_share"),
            ]
        return F.struct(*fields)

    return df.agg(F.array(*map(aggregate_late, threshold_hours)).alias("waits")).select(
        F.inline("waits")
    )
