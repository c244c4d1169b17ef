"""Service duration reports: per courier, per phase and end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    isnotnull,
    lit,
)

from waybill.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    elapsed_signed,
)
from waybill.functions.durations import measured
from waybill.functions.numbers import exact_sum, percent, rounded_ratio
from waybill.operators.percentiles import summarize_histogram, build_histogram
from waybill.operators.shaping import create_label_df
from waybill.plans.lifecycle import PHASE_LABELS, unpivot_phase_durations
from waybill.plans.warehouse.facts import get_key_mapping
from waybill.plans.warehouse.store import open_warehouse
from waybill.sources.operational import Source


def courier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume, mean phase minutes, incidents and completion per known courier, busiest first.

    The means exclude null and zero durations.
    """
    warehouse = open_warehouse(spark, source)
    avg_duration_exprs = [
        (avg(measured(col(duration_col))) / SECONDS_PER_MINUTE).alias(
            f"avg_{duration_col.removesuffix('_s')}_min"
        )
        for duration_col in PHASE_LABELS
    ]
    courier_metrics = (
        warehouse.lifecycles()
        .groupBy("courier_key")
        .agg(
            count("*").alias("services"),
            *avg_duration_exprs,
            count_if(col("incident_count") > 0).alias("with_incidents"),
            count("closed_at").alias("completed"),
        )
        .withColumn("completed_pct", percent(col("completed"), col("services")))
    )
    return (
        get_key_mapping(warehouse, "courier_id")
        .join(courier_metrics, "courier_key")
        .drop("courier_key")
        .orderBy(desc("services"), "courier_id")
    )


def end_to_end_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single-row summary of the signed duration from request to closure.

    ``completed`` counts all closed services; the statistics exclude those with no start time.
    """
    closed_services = (
        open_warehouse(spark, source)
        .lifecycles()
        .filter(isnotnull("closed_at"))
        .select(elapsed_signed(col("started_at"), col("closed_at")).alias("seconds"))
    )
    total_seconds = exact_sum(col("seconds"))
    duration_count = count("seconds")
    return closed_services.agg(
        count("*").alias("completed"),
        rounded_ratio(total_seconds, duration_count * SECONDS_PER_MINUTE).alias(
            "avg_minutes"
        ),
        rounded_ratio(total_seconds, duration_count * SECONDS_PER_HOUR).alias(
            "avg_hours"
        ),
        rounded_ratio(total_seconds, duration_count * SECONDS_PER_DAY).alias(
            "avg_days"
        ),
        rounded_ratio(F.min("seconds"), SECONDS_PER_HOUR).alias("min_hours"),
        rounded_ratio(F.max("seconds"), SECONDS_PER_HOUR).alias("max_hours"),
    )


def phase_bottlenecks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, min, max and exact median of positive durations per phase, slowest first.

    Always returns four rows; a phase with no positive durations has null statistics.
    """
    durations = unpivot_phase_durations(open_warehouse(spark, source).lifecycles())
    stats = summarize_histogram(
        build_histogram(durations, ["phase"], "seconds"), ["phase"], {"median": 0.5}
    )
    phases = create_label_df(spark, "phase", PHASE_LABELS.values())
    return (
        phases.join(stats, "phase", "left")
        .select(
            "phase",
            coalesce("n", lit(0)).alias("services"),
            rounded_ratio(col("total"), col("n") * SECONDS_PER_MINUTE).alias(
                "avg_minutes"
            ),
            rounded_ratio(col("total"), col("n") * SECONDS_PER_HOUR).alias("avg_hours"),
            rounded_ratio(col("minimum"), SECONDS_PER_MINUTE).alias("min_minutes"),
            rounded_ratio(col("maximum"), SECONDS_PER_MINUTE).alias("max_minutes"),
            rounded_ratio(col("median"), SECONDS_PER_MINUTE).alias("median_minutes"),
        )
        .orderBy(desc_nulls_first("avg_minutes"), "phase")
    )
