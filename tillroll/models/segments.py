"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

import logging

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.customers import compute_rfm_metrics
from tillroll.session import materialize

log = logging.getLogger(__name__)

MEASURES = ("recency_days", "frequency", "monetary")
SEEDS = range(10)
MAX_ITERATIONS = 100
# K-means has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def fit_segmentation_model(customers: DataFrame, num_segments: int) -> PipelineModel:
    """Fit a pipeline that log-transforms and standardises the RFM metrics, then assigns `segment_no` by k-means."""
    log_features_sql = ", ".join(
        f"ln(1 + greatest(double({name}), 0)) AS log_{name}" for name in MEASURES
    )
    preprocessor = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_features_sql} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"log_{name}" for name in MEASURES], outputCol="logs"
            ),
            StandardScaler(inputCol="logs", outputCol="point", withMean=True),
        ]
    ).fit(customers)
    # Deduplicate feature vectors into weighted points, so that initial centroids are always distinct.
    points = materialize(preprocessor.transform(customers).groupBy("point").count())
    return PipelineModel([*preprocessor.stages, _fit_kmeans(points, num_segments)])


def _fit_kmeans(points: DataFrame, num_segments: int) -> Transformer:
    """Fit k-means on weighted points, retrying with the next seed if there are avoidable empty clusters."""
    expected_clusters = min(num_segments, points.count())
    if expected_clusters < 2:
        return SQLTransformer(statement="SELECT *, 0 AS segment_no FROM __THIS__")
    kmeans = KMeans(
        featuresCol="point",
        weightCol="count",
        predictionCol="segment_no",
        k=num_segments,
    )
    kmeans.setMaxIter(MAX_ITERATIONS).setTol(TOLERANCE)
    for seed in SEEDS:
        model = kmeans.setSeed(seed).setInitSteps(2 + seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) >= expected_clusters:
            break
    log.info(
        "Summed squared distance to the segment centres: %.1f",
        model.summary.trainingCost,
    )
    return model


def segment_customers(
    transactions: DataFrame, model_path: str, num_segments: int = 5
) -> DataFrame:
    """Fit on all known customers, save the pipeline model, and return each customer's segment."""
    customers = compute_rfm_metrics(transactions)
    if customers.isEmpty():
        return customers.withColumn("segment_no", F.lit(0))
    model = fit_segmentation_model(customers, num_segments)
    model.save(model_path)
    return model.transform(customers).select(*customers.columns, "segment_no")
