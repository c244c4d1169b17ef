"""Reconciliation of the status log, offline uploads and incident reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.types import StructType

from waybill.functions.clock import to_wall_second, truncate_to_second
from waybill.functions.numbers import parse_id
from waybill.operators.shaping import conform_to_schema, union_labeled
from waybill.plans.lifecycle import (
    Status,
    event_time,
    has_status,
    get_services_with_milestones,
)
from waybill.sources.operational import SCHEMAS, Source, open_source
from waybill.sources.uploads import ACCEPTED_STATUS, parse_uploads, split_fields


def uploads_as_log_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Conform accepted upload lines to the status log schema, with a null ``logged_at``."""
    parsed_df = parse_uploads(open_source(spark, source)["status_uploads"])
    accepted_df = parsed_df.filter(col("verdict") == ACCEPTED_STATUS)
    return conform_to_schema(accepted_df, StructType.fromDDL(SCHEMAS["status_log"]))


def unreadable_upload_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Count handheld upload lines with unparseable IDs, by ID field and raw value."""
    return (
        split_fields(open_source(spark, source)["status_uploads"])
        .unpivot([], ["service_id", "status_id"], "field", "text")
        .filter(isnotnull("text") & parse_id(col("text")).isNull())
        .groupBy("field", "text")
        .agg(count("*").alias("lines"))
    )


def milestones_from_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Return uploaded milestones of known services that are not logged, or predate the logged ones."""
    tables = open_source(spark, source)
    stage_statuses = set(Status) - {Status.INCIDENT}

    def get_earliest_events(log_df: DataFrame, output_col: str) -> DataFrame:
        grouped_events = log_df.filter(has_status(*stage_statuses)).groupBy(
            "service_id", "status_id"
        )
        return grouped_events.agg(F.min(event_time()).alias(output_col)).filter(
            isnotnull(output_col)
        )

    uploaded_df = get_earliest_events(
        uploads_as_log_rows(spark, tables), "uploaded_event_at"
    )
    logged_df = get_earliest_events(tables["status_log"], "logged_event_at")
    return (
        uploaded_df.join(tables["services"].select("service_id"), "service_id")
        .join(logged_df, ["service_id", "status_id"], "left")
        .filter("logged_event_at IS NULL OR uploaded_event_at < logged_event_at")
    )


def resent_events(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate events in the status log, ignoring fractional seconds."""
    event_keys = ["service_id", "status_id", "status_date", "status_time"]
    return (
        open_source(spark, source)["status_log"]
        .withColumn("status_time", truncate_to_second(col("status_time")))
        .groupBy(*event_keys)
        .agg(count("*").alias("log_rows"), F.max("logged_at").alias("last_logged_at"))
        .filter(col("log_rows") > 1)
        .dropna(subset=event_keys)
    )


def incident_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Union logged and reported incidents, labeling each ``origin`` as ``log`` or ``report``."""
    tables = open_source(spark, source)
    logged_df = tables["status_log"].filter(has_status(Status.INCIDENT))
    incidents_by_origin = {
        "log": logged_df.select("service_id", event_time().alias("occurred_at")),
        "report": tables["incidents"].select("service_id", "occurred_at"),
    }
    return union_labeled(incidents_by_origin, "origin")


def incident_count_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find services whose logged and reported incident counts differ."""
    return (
        incident_signals(spark, source)
        .filter(isnotnull("service_id"))
        .groupBy("service_id")
        .pivot("origin", ["log", "report"])
        .count()
        .toDF("service_id", "log_rows", "reports")
        .fillna(0)
        .filter(col("log_rows") != col("reports"))
    )


def incident_report_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the seconds between each service's first logged and first reported incident.

    Only services with both are included. Timestamps are truncated to seconds before subtraction.
    """
    tables = open_source(spark, source)
    first_reports_df = (
        tables["incidents"].groupBy("service_id").agg(F.min("occurred_at").alias("at"))
    )
    gap_seconds = F.abs(
        to_wall_second(col("at")) - to_wall_second(col("first_incident_at"))
    )
    return (
        get_services_with_milestones(tables, "first_incident_at")
        .join(first_reports_df.dropna(), "service_id")
        .select("service_id", gap_seconds.alias("gap_s"))
    )
