"""Predict an incident's type from its free-text description."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    isnotnull,
    lit,
    split,
    to_date,
)

from waybill.functions.text import plain_words
from waybill.models import DEFAULT_CUTOFF
from waybill.models.results import Quality, publish_predictions
from waybill.operators.joins import join_lookup
from waybill.runtime import materialize, new_work_dir
from waybill.sources.operational import Source, open_source


def _tokenize_descriptions(incidents: DataFrame) -> DataFrame:
    """Add the description's distinct tokens as ``words``. Missing text yields one empty token."""
    tokens = array_distinct(split(plain_words(col("description")), " "))
    return incidents.withColumn("words", tokens)


def train_classifier(training_df: DataFrame) -> PipelineModel:
    """Fit naive Bayes to ``words`` and ``incident_type_id``, weighting rows by ``count``.

    Feature hashing includes every token without collecting a vocabulary.
    """
    label_indexer = StringIndexer(
        inputCol="incident_type_id", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_df)
    stages = [
        HashingTF(inputCol="words", outputCol="features"),
        NaiveBayes(weightCol="count"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_type",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training_df))


def predict_incident_types(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict a type for every incident that is unlabeled, undated or on or after ``cutoff``.

    The remaining incidents form the training set, aggregated to counts by description and type.
    Descriptions are also deduplicated before scoring.
    """
    target = target or new_work_dir(spark, "incident-types")
    incidents = open_source(spark, source)["incidents"]
    is_training = isnotnull("incident_type_id") & (to_date("occurred_at") < cutoff)
    counts = (
        incidents.filter(is_training).groupBy("description", "incident_type_id").count()
    )
    training_df = materialize(_tokenize_descriptions(counts).drop("description"))

    if training_df.isEmpty():
        scored_incidents = incidents.limit(0).withColumn("predicted_type", lit(None))
    else:
        train_classifier(training_df).write().overwrite().save(f"{target}/model")
        inference_df = incidents.filter(~is_training.eqNullSafe(True)).fillna(
            "", "description"
        )
        descriptions = _tokenize_descriptions(
            inference_df.select("description").distinct()
        )
        scored_descriptions = PipelineModel.load(f"{target}/model").transform(
            descriptions
        )
        type_lookup = materialize(
            scored_descriptions.select("description", "predicted_type")
        )
        scored_incidents = join_lookup(inference_df, type_lookup, "description")

    predicted_type_id = col("predicted_type").cast("long").alias("predicted_type_id")
    predictions = scored_incidents.select(
        "incident_id", "incident_type_id", predicted_type_id
    )
    return publish_predictions(predictions, target, _evaluate_accuracy)


def _evaluate_accuracy(predictions: DataFrame) -> Quality:
    is_correct = (col("incident_type_id") == col("predicted_type_id")).cast("double")
    metrics = predictions.agg(
        count(is_correct).alias("typed"), avg(is_correct).alias("accuracy")
    )
    return metrics.first().asDict()
