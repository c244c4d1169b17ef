"""Reports on incident frequency and the impact of incidents on service duration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, lit, when

from waybill.functions.clock import SECONDS_PER_HOUR
from waybill.functions.numbers import rounded_ratio
from waybill.functions.text import normalize_wording
from waybill.operators.percentiles import (
    summarize_histogram,
    build_histogram,
    compute_upper_fences,
)
from waybill.plans.lifecycle import PHASE_LABELS
from waybill.plans.warehouse.model import BY_SERVICE_OPTIONS
from waybill.plans.warehouse.store import open_warehouse
from waybill.runtime import materialize
from waybill.sources.operational import Source

# Labels for services with and without incidents.
WITH_INCIDENTS_LABEL = "Con Novedades"
WITHOUT_INCIDENTS_LABEL = "Sin Novedades"


def incident_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count incident fact rows per exact description (including null), most frequent first."""
    counts = open_warehouse(spark, source).description_counts()
    return counts.orderBy(desc("occurrences"), "description")


def incident_frequency_by_service(spark: SparkSession, source: Source) -> DataFrame:
    """Run :func:`incident_frequency`, counting each incident of a known service once."""
    return incident_frequency(spark, open_warehouse(spark, source, BY_SERVICE_OPTIONS))


def incident_frequency_normalized(spark: SparkSession, source: Source) -> DataFrame:
    """Count incidents of known services per description, ignoring case, accents and spacing.

    ``variants`` is the number of distinct spellings. Normalization runs once per distinct spelling.
    """
    return (
        open_warehouse(spark, source, BY_SERVICE_OPTIONS)
        .description_counts()
        .groupBy(normalize_wording(col("description")).alias("wording"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("description").alias("variants"),
        )
    )


def incident_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the total duration in hours of assigned services with and without incidents.

    Outliers above each group's upper fence are excluded.
    """
    group_cols = ["service_type"]
    service_type = when(col("incident_count") > 0, WITH_INCIDENTS_LABEL).otherwise(
        WITHOUT_INCIDENTS_LABEL
    )
    total_seconds = sum(coalesce(duration_col, lit(0)) for duration_col in PHASE_LABELS)
    durations = (
        open_warehouse(spark, source)
        .lifecycles()
        .filter(col("assignment_s") > 0)
        .select(service_type.alias("service_type"), total_seconds.alias("seconds"))
    )
    histogram = materialize(build_histogram(durations, group_cols, "seconds"))
    upper_fences = broadcast(compute_upper_fences(histogram, group_cols))
    inliers = (
        histogram.join(upper_fences, group_cols)
        .filter(col("value") <= col("fence"))
        .drop("fence")
    )
    return (
        summarize_histogram(inliers, group_cols, {"median": 0.5})
        .select(
            "service_type",
            col("n").alias("services"),
            rounded_ratio(col("total"), col("n") * SECONDS_PER_HOUR).alias("avg_hours"),
            rounded_ratio(col("minimum"), SECONDS_PER_HOUR).alias("min_hours"),
            rounded_ratio(col("maximum"), SECONDS_PER_HOUR).alias("max_hours"),
            rounded_ratio(col("median"), SECONDS_PER_HOUR).alias("median_hours"),
        )
        .orderBy("service_type")
    )
