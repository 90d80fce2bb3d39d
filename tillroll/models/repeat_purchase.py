"""Repeat purchase prediction using logistic regression on customer purchase history."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import safe_divide
from tillroll.operators.stored import filter_customer_purchases, get_latest_sale_date
from tillroll.session import materialize

log = logging.getLogger(__name__)

# Number of historical periods used for training; four quarters average out seasonality.
TRAINING_PERIODS = 4
_LOG_SCALED_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "tenure_days",
    "recent_orders",
)
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics for the holdout period. ROC AUC is None unless both classes are present."""

    area_under_roc: float | None
    mean_probability: float | None
    share_bought_again: float | None


def build_customer_snapshots(
    transactions: DataFrame, horizon_days: int, training_periods: int = TRAINING_PERIODS
) -> DataFrame:
    """Build customer features as of several cutoffs, labelled by whether a purchase followed within the horizon.

    The cutoff of `period` n is n horizons before the last day of data. Neither the features nor the
    labels of periods above 1 use data after the cutoff of period 1, which prevents leakage.
    """
    purchases = filter_customer_purchases(transactions)
    orders = purchases.groupBy("customer_id", "invoice_no", "sale_date").agg(
        F.sum("total_amount").alias("amount")
    )
    age = F.col("age")
    is_historical = age >= 0
    return (
        orders.withColumn(
            "period", F.explode(F.sequence(F.lit(1), F.lit(1 + training_periods)))
        )
        .withColumn(
            "age",
            F.datediff(get_latest_sale_date(purchases), "sale_date")
            - F.col("period") * horizon_days,
        )
        .filter(age >= -horizon_days)
        .groupBy("customer_id", "period")
        .agg(
            F.min(F.when(is_historical, age)).alias("recency_days"),
            F.count_distinct(F.when(is_historical, F.col("invoice_no"))).alias(
                "frequency"
            ),
            F.sum(F.when(is_historical, F.col("amount"))).alias("monetary"),
            F.max(age).alias("tenure_days"),
            F.count_if(age.between(0, 2 * horizon_days)).alias("recent_orders"),
            F.bool_or(~is_historical).alias("bought_again"),
        )
        .filter(F.col("frequency") > 0)
    )


def fit_model(training: DataFrame, horizon_days: int) -> PipelineModel:
    """Fit a model for `with_probability`, falling back to a recency heuristic if either class is missing."""
    if training.select("bought_again").distinct().count() < 2:
        probability_sql = (
            f"{horizon_days:d} / double({horizon_days:d} + recency_days) / 2"
        )
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {probability_sql} AS chance FROM __THIS__"
                )
            ]
        )
    log_features_sql = ", ".join(
        f"ln(1 + greatest(double({name}), 0)) AS log_{name}"
        for name in _LOG_SCALED_FEATURES
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_features_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in _LOG_SCALED_FEATURES],
            outputCol="features",
        ),
        LogisticRegression(probabilityCol="chances", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(
        training.withColumn("label", F.col("bought_again").cast("int"))
    )


def with_probability(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add the repeat purchase `probability` to rows from `build_customer_snapshots`."""
    predictions = model.transform(customers)
    probability = (
        vector_to_array("chances")[1]
        if "chances" in predictions.columns
        else F.col("chance")
    )
    return predictions.select(*customers.columns, probability.alias("probability"))


def evaluate_predictions(predictions: DataFrame) -> ClassificationMetrics:
    """Evaluate `probability` against `bought_again`. Scores are binned to four decimal places for ROC AUC."""
    label = F.col("bought_again")
    probability = F.col("probability")
    score_bins = predictions.groupBy(
        F.floor(probability * _SCORE_BINS).alias("step")
    ).agg(
        F.count_if(label).cast("double").alias("buyers"),
        F.count_if(~label).cast("double").alias("others"),
        F.sum(probability).alias("expected"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("step")) - F.col("others") / 2
    positives = F.sum("buyers")
    negatives = F.sum("others")
    metrics = score_bins.withColumn("wins", F.col("buyers") * negatives_below).agg(
        safe_divide(F.sum("wins"), positives * negatives),
        safe_divide(F.sum("expected"), positives + negatives),
        safe_divide(positives, positives + negatives),
    )
    return ClassificationMetrics(*metrics.first())


def backtest(
    transactions: DataFrame,
    model_path: str,
    horizon_days: int = 90,
    training_periods: int = TRAINING_PERIODS,
) -> tuple[DataFrame, ClassificationMetrics]:
    """Train without the last `horizon_days`, save the model, and score customers for the holdout period."""
    snapshots = materialize(
        build_customer_snapshots(transactions, horizon_days, training_periods)
    )
    model = fit_model(snapshots.filter(F.col("period") > 1), horizon_days)
    model.save(model_path)
    predictions = with_probability(
        model, snapshots.filter(F.col("period") == 1)
    ).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "bought_again",
        "probability",
    )
    metrics = evaluate_predictions(predictions)
    log.info("Repeat purchase model on the last %d days: %s", horizon_days, metrics)
    return predictions, metrics
