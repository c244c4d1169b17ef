"""Predict delivery time and incident risk for individual services."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    hour,
    isnotnull,
    lit,
    log,
    to_date,
    weekday,
)

from waybill.models import DEFAULT_CUTOFF
from waybill.models.additive import IDENTITY_LINK, LOGIT_LINK, AdditiveModel
from waybill.models.results import Quality, publish_predictions
from waybill.operators.percentiles import summarize_histogram, build_histogram
from waybill.plans.lifecycle import service_lifecycles
from waybill.runtime import materialize, new_work_dir
from waybill.sources.operational import Source
from waybill.sources.tables import StoredTable

DELIVERY_FACTORS = ("hour", "weekday", "courier_id", "site_id")
RISK_FACTORS = ("hour", "customer_id", "courier_id", "site_id")


def _extract_time_factors(timestamp_col: str) -> dict[str, Column]:
    return {
        "hour": hour(timestamp_col).cast("long"),
        "weekday": weekday(to_date(timestamp_col)).cast("long"),
    }


def _before(timestamp_col: str, cutoff: date) -> Column:
    return to_date(timestamp_col) < cutoff


def predict_delivery_times(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the delivery time in seconds for every service picked up on or after ``cutoff``.

    Pickup hour, weekday, courier and site are multiplicative effects on a baseline duration. Fitting
    on a log scale limits the influence of outliers caused by incorrect timestamps.
    """
    target = target or new_work_dir(spark, "delivery-time")
    services = materialize(
        service_lifecycles(spark, source)
        .filter(isnotnull("picked_up_at"))
        .withColumns(_extract_time_factors("picked_up_at"))
        .select(
            "service_id",
            "picked_up_at",
            "delivered_at",
            "delivery_s",
            *DELIVERY_FACTORS,
        )
    )
    is_before_cutoff = _before("picked_up_at", cutoff)
    training_df = services.filter(
        is_before_cutoff & _before("delivered_at", cutoff) & (col("delivery_s") > 0)
    )

    model_table = StoredTable(spark, f"{target}/model")
    model = AdditiveModel(model_table, DELIVERY_FACTORS, IDENTITY_LINK, prior_rows=2)
    model.fit(training_df, log("delivery_s"))
    predictions = model.predict(
        services.filter(~is_before_cutoff), "log_seconds"
    ).select(
        "service_id",
        col("delivery_s").alias("actual_s"),
        exp("log_seconds").alias("predicted_s"),
    )
    return publish_predictions(
        predictions, target, lambda df: _evaluate_delivery_predictions(df, training_df)
    )


def _evaluate_delivery_predictions(
    predictions: DataFrame, training_df: DataFrame
) -> Quality:
    """Compute the mean absolute error of the model and of a training-median baseline."""
    stats = summarize_histogram(
        build_histogram(training_df, [], "delivery_s"), [], {"median": 0.5}
    ).first()
    median = stats.median if stats else None
    actual = col("actual_s")
    metrics = predictions.filter(actual > 0).agg(
        count("*").alias("services"),
        avg(F.abs(actual - col("predicted_s"))).alias("model_mae_s"),
        avg(F.abs(actual - lit(median))).alias("baseline_mae_s"),
    )
    return metrics.first().asDict()


def predict_incident_risk(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict incident probability at start time for every service started on or after ``cutoff``.

    Start hour, customer, courier and site are multiplicative effects on the baseline odds.
    """
    target = target or new_work_dir(spark, "incident-risk")
    services = materialize(
        service_lifecycles(spark, source)
        .filter(isnotnull("started_at"))
        .withColumns(
            {
                **_extract_time_factors("started_at"),
                "had_incident": col("incident_count") > 0,
            }
        )
        .select("service_id", "started_at", "had_incident", *RISK_FACTORS)
    )
    is_before_cutoff = _before("started_at", cutoff)

    model_table = StoredTable(spark, f"{target}/model")
    model = AdditiveModel(model_table, RISK_FACTORS, LOGIT_LINK, prior_rows=25)
    model.fit(services.filter(is_before_cutoff), col("had_incident").cast("double"))
    predictions = model.predict(services.filter(~is_before_cutoff), "risk")
    return publish_predictions(
        predictions.select("service_id", "had_incident", "risk"),
        target,
        _evaluate_risk_predictions,
    )


def _evaluate_risk_predictions(predictions: DataFrame) -> Quality:
    """Compute calibration metrics, plus ROC AUC if both classes are present."""
    scored_df = predictions.select(
        "risk", col("had_incident").cast("double").alias("label")
    )
    metrics = scored_df.agg(
        count("*").alias("services"),
        avg("label").alias("incident_rate"),
        avg("risk").alias("mean_risk"),
    ).first()
    auc = None
    if metrics.incident_rate not in (None, 0, 1):
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="risk", numBins=0
        ).evaluate(scored_df)
    return {**metrics.asDict(), "area_under_roc": auc}
