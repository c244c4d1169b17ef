"""Duration metrics by customer, site, courier and time period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, hour, isnotnull, when

from waybill.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    elapsed_signed,
    month_start,
)
from waybill.functions.durations import format_duration, measured
from waybill.functions.labels import day_period
from waybill.functions.numbers import exact_sum, rounded_ratio
from waybill.operators.groups import with_group_stats
from waybill.operators.percentiles import summarize_histogram, build_histogram
from waybill.plans.lifecycle import (
    get_timed_deliveries,
    unpivot_phase_durations,
    service_lifecycles,
    get_services_with_milestones,
)
from waybill.plans.operations.couriers import courier_shifts
from waybill.runtime import materialize
from waybill.sources.operational import Source, open_source

QUARTILES = {"q1_s": 0.25, "median_s": 0.5, "q3_s": 0.75}


def customer_service_levels(
    spark: SparkSession, source: Source, limit_s: int = 30 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Return each customer's on-time assignments and mean delivery time with and without incidents.

    An assignment is on time if it is made within ``limit_s`` seconds of the request. This includes
    assignments timestamped before the request because of clock skew.
    """
    assignment_s = elapsed_signed(col("started_at"), col("assigned_at"))
    had_incident = col("incident_count") > 0
    delivery_s = measured(col("delivery_s"))
    return (
        service_lifecycles(spark, source)
        .groupBy("customer_id")
        .agg(
            count("*").alias("services"),
            count_if(assignment_s <= limit_s).alias("assigned_in_time"),
            count_if(had_incident).alias("with_incidents"),
            avg(when(had_incident, delivery_s)).alias("avg_troubled_delivery_s"),
            avg(when(~had_incident, delivery_s)).alias("avg_smooth_delivery_s"),
        )
    )


def customer_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's mean hours from request to delivery, rounded exactly for statements.

    Durations are signed, like the end-to-end time, so that opposite clock errors can cancel out.
    """
    turnaround_s = elapsed_signed(col("started_at"), col("delivered_at"))
    return (
        get_services_with_milestones(
            open_source(spark, source), "started_at", "delivered_at"
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("services"),
            rounded_ratio(exact_sum(turnaround_s), count("*") * SECONDS_PER_HOUR).alias(
                "avg_hours"
            ),
        )
    )


def site_delivery_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, minimum and maximum delivery duration for each site."""
    return (
        get_timed_deliveries(open_source(spark, source))
        .groupBy("site_id")
        .agg(
            count("*").alias("services"),
            avg("delivery_s").alias("avg_delivery_s"),
            F.min("delivery_s").alias("min_delivery_s"),
            F.max("delivery_s").alias("max_delivery_s"),
        )
    )


def delivery_by_day_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean delivery duration, grouped by the day period of the pickup."""
    return (
        get_timed_deliveries(open_source(spark, source))
        .groupBy(day_period(hour("picked_up_at")).alias("day_period"))
        .agg(count("*").alias("services"), avg("delivery_s").alias("avg_delivery_s"))
    )


def slow_for_their_site(
    spark: SparkSession, source: Source, factor: float = 2.0
) -> DataFrame:
    """Return deliveries that took more than ``factor`` times their site's mean duration."""
    deliveries_df = materialize(
        get_timed_deliveries(open_source(spark, source))
        .filter(isnotnull("site_id"))
        .select("service_id", "site_id", "delivery_s")
    )
    with_site_avg_df = with_group_stats(
        deliveries_df, ["site_id"], site_avg_s=avg("delivery_s")
    )
    return with_site_avg_df.filter(col("delivery_s") > factor * col("site_avg_s"))


def monthly_phase_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact, interpolated quartiles of each phase's duration by service start month."""
    group_columns = ["month_start", "phase"]
    started_df = service_lifecycles(spark, source).filter(isnotnull("started_at"))
    durations_df = unpivot_phase_durations(
        started_df, month_start(col("started_at")).alias("month_start")
    )
    stats_df = summarize_histogram(
        build_histogram(durations_df, group_columns, "seconds"),
        group_columns,
        QUARTILES,
    )
    return stats_df.select(*group_columns, col("n").alias("services"), *QUARTILES)


def reversed_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each courier's deliveries timestamped before pickup, a sign of device clock skew."""
    return (
        get_services_with_milestones(
            open_source(spark, source), "picked_up_at", "delivered_at"
        )
        .withColumn("seconds", elapsed_signed(col("picked_up_at"), col("delivered_at")))
        .filter(col("seconds") < 0)
        .groupBy("courier_id")
        .agg(
            count("*").alias("services"),
            (F.min("seconds") / SECONDS_PER_MINUTE).alias("worst_minutes"),
        )
    )


def courier_timesheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return each courier's monthly shift count and total time worked as ``HH:MM:SS``."""
    shift_duration_s = elapsed_signed(col("shift_start"), col("shift_end"))
    return (
        courier_shifts(spark, source)
        .groupBy("courier_id", month_start(col("shift_start")).alias("month_start"))
        .agg(
            count("*").alias("shifts"),
            format_duration(F.sum(shift_duration_s)).alias("worked_text"),
        )
    )
