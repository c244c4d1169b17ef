"""Storage for model predictions and evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waybill.sources.files import Journal
from waybill.sources.tables import StoredTable

logger = logging.getLogger(__name__)

Quality = dict[str, float | None]


def publish_predictions(
    predictions: DataFrame, target: str, evaluate: Callable[[DataFrame], Quality]
) -> DataFrame:
    """Write and return the predictions, logging and recording the metrics from ``evaluate``."""
    spark = predictions.sparkSession
    table = StoredTable(spark, f"{target}/predictions")
    table.replace(predictions)
    stored_predictions = table.read()

    metrics = evaluate(stored_predictions)
    logger.info("Quality of %s: %s", target, metrics)
    Journal(spark, f"{target}/quality").append(metrics)
    return stored_predictions


def read_latest_metrics(spark: SparkSession, target: str) -> Quality | None:
    """Return the metrics recorded by the latest run under ``target``."""
    return Journal(spark, f"{target}/quality").latest()
