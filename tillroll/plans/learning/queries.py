"""Queries that train a model. Models and their evaluation metrics are saved in the run's work folder."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.models import forecast, recommendations, repeat_purchase, segments
from tillroll.plans.inputs import stored
from tillroll.session import allocate_work_folder
from tillroll.sources.folders import Folder
from tillroll.sources.tables import SnapshotTable


def _write_quality_report(spark: SparkSession, folder: str, quality) -> None:
    Folder(spark, folder).write_text("quality.json", json.dumps(asdict(quality)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each known customer to one of five segments by recency, frequency and monetary value."""
    model_path = f"{allocate_work_folder(spark, 'segments')}/model"
    return cast_decimals_to_double(
        segments.segment_customers(stored(spark, data_dir), model_path)
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted purchase probability and actual outcome, holding out the last 90 days."""
    folder = allocate_work_folder(spark, "repeat-purchase")
    predictions, metrics = repeat_purchase.backtest(
        stored(spark, data_dir), f"{folder}/model"
    )
    _write_quality_report(spark, folder, metrics)
    return cast_decimals_to_double(predictions)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per country, holding out the last four weeks."""
    predictions, metrics = forecast.backtest(stored(spark, data_dir))
    _write_quality_report(spark, allocate_work_folder(spark, "forecast"), metrics)
    return predictions


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer that they had not bought as of 90 days before the latest sale."""
    folder = allocate_work_folder(spark, "recommendations")
    table = SnapshotTable(spark, f"{folder}/offers")
    _write_quality_report(
        spark, folder, recommendations.backtest(stored(spark, data_dir), table)
    )
    return table.read()
