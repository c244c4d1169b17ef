"""Count and percentage breakdowns of services, log rows and incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    hour,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    try_element_at,
)

from waybill.functions.clock import date_parts, month_start
from waybill.functions.labels import month_name, weekday_name
from waybill.functions.numbers import percent, percent_label
from waybill.operators.groups import top_rank_per_group, with_group_stats
from waybill.plans.lifecycle import (
    STAGES,
    service_milestones,
    get_services_with_milestones,
    get_timed_events,
)
from waybill.sources.operational import Source, open_source


def daily_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Count the services started each day, whether or not they match the warehouse dimensions."""
    return (
        get_services_with_milestones(open_source(spark, source), "started_at")
        .groupBy(to_date("started_at").alias("date"))
        .agg(count("*").alias("services"))
        .withColumns(date_parts(col("date")))
    )


def seasonal_week(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests by month and weekday across all years, to show seasonality in the weekly pattern."""
    return (
        daily_requests(spark, source)
        .groupBy(
            month_name(col("month")).alias("month_name"),
            weekday_name(col("weekday")).alias("weekday_name"),
        )
        .agg(F.sum("services").alias("services"))
    )


def statuses_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count timestamped log rows by hour of day and status, to show when each activity happens."""
    return (
        get_timed_events(open_source(spark, source)["status_log"])
        .groupBy(hour("event_at").alias("hour"), "status_id")
        .agg(count("*").alias("log_rows"))
    )


def monthly_completion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of closed services by start month."""
    return (
        service_milestones(spark, source)
        .filter(isnotnull("started_at"))
        .groupBy(month_start(col("started_at")).alias("month_start"))
        .agg(count("*").alias("services"), count("closed_at").alias("closed"))
        .withColumn("closed_label", percent_label(col("closed"), col("services")))
    )


def lifecycle_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Count services by their observed sequence of lifecycle stages."""
    stage_structs = [
        struct(col(milestone_col).alias("at"), lit(rank), lit(stage).alias("stage"))
        for rank, (stage, milestone_col) in enumerate(STAGES.items())
    ]
    path = sort_array(
        F.filter(array(*stage_structs), lambda stage: stage["at"].isNotNull())
    )["stage"]
    return (
        service_milestones(spark, source)
        .groupBy(path.alias("stages"))
        .agg(count("*").alias("services"))
        .select(
            array_join("stages", " > ").alias("path"),
            size("stages").alias("length"),
            try_element_at("stages", lit(1)).alias("first_stage"),
            try_element_at("stages", lit(-1)).alias("last_stage"),
            "services",
        )
    )


def customer_courier_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Count services per customer and courier. Missing IDs are grouped under null."""
    services_df = open_source(spark, source)["services"]
    return services_df.groupBy("customer_id", "courier_id").agg(
        count("*").alias("services")
    )


def customer_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's service count and percentage of the total, to show demand concentration."""
    services_df = open_source(spark, source)["services"]
    return (
        services_df.groupBy("customer_id")
        .agg(count("*").alias("services"))
        .withColumn("share_pct", percent(col("services"), lit(services_df.count())))
    )


def courier_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact distinct counts of the customers and sites that each courier has served."""
    return (
        open_source(spark, source)["services"]
        .filter(isnotnull("courier_id"))
        .groupBy("courier_id")
        .agg(
            count_distinct("customer_id").alias("customers"),
            count_distinct("site_id").alias("sites"),
        )
    )


def main_courier_per_site(spark: SparkSession, source: Source) -> DataFrame:
    """Return the courier with the most services at each site, including ties."""
    counts_df = (
        open_source(spark, source)["services"]
        .filter(isnotnull("site_id") & isnotnull("courier_id"))
        .groupBy("site_id", "courier_id")
        .agg(count("*").alias("services"))
    )
    return top_rank_per_group(counts_df, ["site_id"], "services")


def daily_incident_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Count incident reports per day. Reports without a timestamp are grouped under null."""
    incidents_df = open_source(spark, source)["incidents"]
    incident_date = to_date("occurred_at").alias("incident_date")
    return incidents_df.groupBy(incident_date).agg(count("*").alias("reports"))


def incident_type_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count reports by month and incident type, with each type's percentage of the monthly total."""
    counts_df = (
        open_source(spark, source)["incidents"]
        .groupBy(
            month_start(col("occurred_at")).alias("month_start"), "incident_type_id"
        )
        .agg(count("*").alias("reports"))
    )
    return with_group_stats(
        counts_df, ["month_start"], in_month=F.sum("reports")
    ).select(
        *counts_df.columns, percent(col("reports"), col("in_month")).alias("share_pct")
    )
