"""Derive service lifecycle events, milestones and phase durations from the status log."""

from collections.abc import Collection, Iterable
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, hour, isnotnull, when

from waybill.functions import clock
from waybill.functions.labels import day_period
from waybill.operators.shaping import explode_records
from waybill.sources.operational import Source, Tables, open_source


class Status(IntEnum):
    """Lifecycle codes in the status log. Any other code is invalid."""

    STARTED = 1
    ASSIGNED = 2
    INCIDENT = 3
    PICKED_UP = 4
    DELIVERED = 5
    CLOSED = 6


# Each milestone is the earliest or the latest event of one status.
MILESTONE_DEFINITIONS = {
    "started_at": (Status.STARTED, "min"),
    "assigned_at": (Status.ASSIGNED, "min"),
    "first_incident_at": (Status.INCIDENT, "min"),
    "last_incident_at": (Status.INCIDENT, "max"),
    "picked_up_at": (Status.PICKED_UP, "min"),
    "delivered_at": (Status.DELIVERED, "min"),
    "closed_at": (Status.CLOSED, "min"),
}

# The expected lifecycle stages, in order. An incident is not a stage.
STAGES = {
    "started": "started_at",
    "assigned": "assigned_at",
    "picked_up": "picked_up_at",
    "delivered": "delivered_at",
    "closed": "closed_at",
}

# Each duration runs from its first non-null start milestone to its end milestone.
DURATIONS = {
    "assignment_s": (["started_at"], "assigned_at"),
    "incident_s": (["first_incident_at"], "last_incident_at"),
    "pickup_s": (["last_incident_at", "assigned_at"], "picked_up_at"),
    "delivery_s": (["picked_up_at"], "delivered_at"),
    "closing_s": (["delivered_at"], "closed_at"),
}

MEASURES = (*MILESTONE_DEFINITIONS, *DURATIONS, "incident_count")

# Report labels for the four phases that every service goes through.
PHASE_LABELS = {
    "assignment_s": "Asignación",
    "pickup_s": "Recogida",
    "delivery_s": "Entrega",
    "closing_s": "Cierre",
}


def has_status(*statuses: Status) -> Column:
    """Return whether a log row has one of the given status codes."""
    return expr(f"status_id IN ({', '.join(str(status.value) for status in statuses)})")


def event_time() -> Column:
    """Return a log row's event timestamp to the second, or null without a valid date and time."""
    return clock.combine_date_time(col("status_date"), col("status_time"))


def event_second() -> Column:
    """Return :func:`event_time` as wall-clock seconds since the epoch."""
    day = col("status_date")
    time = col("status_time")
    return when(
        clock.is_clock_time(time),
        clock.date_to_epoch_seconds(day) + clock.second_of_day(time),
    )


def is_valid_event(statuses: Iterable[Status] = Status) -> Column:
    """Return whether a log row has a service ID, one of the given statuses and a valid timestamp."""
    has_timestamp = isnotnull("status_date") & clock.is_clock_time(col("status_time"))
    return isnotnull("service_id") & has_status(*statuses) & has_timestamp


def get_timed_events(
    log_df: DataFrame, statuses: Iterable[Status] = Status
) -> DataFrame:
    """Return valid events with the given statuses, without deduplicating them.

    The event time is returned as both ``event_at`` and ``second`` (wall-clock epoch seconds).
    """
    day = col("status_date")
    second_of_day = clock.second_of_day(col("status_time"))
    return log_df.filter(is_valid_event(statuses)).select(
        "service_id",
        "status_id",
        clock.add_seconds(day, second_of_day).alias("event_at"),
        (clock.date_to_epoch_seconds(day) + second_of_day).alias("second"),
    )


def milestone_aggregates(
    names: Collection[str] = MILESTONE_DEFINITIONS,
) -> list[Column]:
    """Build aggregate expressions that compute the named milestones from ``event_at``."""
    return [
        expr(f"{agg_func}(if(status_id = {status.value}, event_at, NULL)) AS {name}")
        for name, (status, agg_func) in MILESTONE_DEFINITIONS.items()
        if name in names
    ]


def filter_lifecycle_events(log_df: DataFrame) -> DataFrame:
    """Keep log rows with a service ID and a lifecycle status, with or without a valid timestamp."""
    return log_df.filter(isnotnull("service_id") & has_status(*Status))


def aggregate_status_log(log_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the log by ``service_id`` into milestones, ``incident_count`` and ``extra_aggs``.

    This is a single aggregation that works in batch or streaming mode. Partial aggregation means
    each service shuffles only one row per input partition, however many log rows it has.
    """
    return (
        filter_lifecycle_events(log_df)
        .withColumn("event_at", event_time())
        .groupBy("service_id")
        .agg(
            *milestone_aggregates(),
            count_if(has_status(Status.INCIDENT)).alias("incident_count"),
            *extra_aggs,
        )
    )


def merge_log_aggregates(partial_aggs_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial aggregates of disjoint parts of the log into one row per service."""
    return partial_aggs_df.groupBy("service_id").agg(
        *(
            expr(f"{agg_func}({name}) AS {name}")
            for name, (_, agg_func) in MILESTONE_DEFINITIONS.items()
        ),
        F.sum("incident_count").alias("incident_count"),
        *extra_aggs,
    )


def with_customer_and_courier(
    log_agg_df: DataFrame, services_df: DataFrame
) -> DataFrame:
    """Add customer and courier IDs after ``service_id``, dropping unknown services."""
    return services_df.select("service_id", "customer_id", "courier_id").join(
        log_agg_df, "service_id"
    )


def with_durations(
    milestones_df: DataFrame, names: Collection[str] = DURATIONS
) -> DataFrame:
    """Add absolute durations in seconds, which are null if the start or end is missing."""
    return milestones_df.withColumns(
        {
            name: clock.elapsed_absolute(coalesce(*start_columns), col(end_column))
            for name, (start_columns, end_column) in DURATIONS.items()
            if name in names
        }
    )


def unpivot_phase_durations(
    lifecycles_df: DataFrame, *id_columns: Column | str
) -> DataFrame:
    """Unpivot durations to one row per service and ``phase``, keeping only positive ``seconds``."""
    phases = (
        {"phase": label, "seconds": col(name)} for name, label in PHASE_LABELS.items()
    )
    return lifecycles_df.select(*id_columns, explode_records(phases)).filter(
        col("seconds") > 0
    )


def get_reached_milestones(log_df: DataFrame, *milestones: str) -> DataFrame:
    """Return the given milestone timestamps for each ``service_id`` that has all of them.

    Cheaper than aggregating the full log, because other statuses are filtered out in the scan.
    """
    statuses = sorted({MILESTONE_DEFINITIONS[name][0] for name in milestones})
    events_df = get_timed_events(log_df, statuses)
    return (
        events_df.groupBy("service_id").agg(*milestone_aggregates(milestones)).dropna()
    )


def get_services_with_milestones(tables: Tables, *milestones: str) -> DataFrame:
    """Join service headers to the given milestones, keeping services that have all of them."""
    milestones_df = get_reached_milestones(tables["status_log"], *milestones)
    return tables["services"].join(milestones_df, "service_id")


def get_timed_deliveries(tables: Tables) -> DataFrame:
    """Return service headers with pickup and delivery timestamps and a positive ``delivery_s``."""
    delivered_df = get_services_with_milestones(tables, "picked_up_at", "delivered_at")
    return with_durations(delivered_df, ["delivery_s"]).filter(col("delivery_s") > 0)


def status_event_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each log row's event time, hour and day period, all null without a valid timestamp."""
    return (
        open_source(spark, source)["status_log"]
        .select("service_id", "status_id", "logged_at", event_time().alias("event_at"))
        .withColumn("hour", hour("event_at"))
        .withColumn("day_period", day_period(col("hour")))
    )


def service_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer, courier, milestones and incident count per known service with lifecycle events."""
    tables = open_source(spark, source)
    return with_customer_and_courier(
        aggregate_status_log(tables["status_log"]), tables["services"]
    )


def service_lifecycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the header, milestones and durations of each service with lifecycle events."""
    tables = open_source(spark, source)
    return with_durations(
        tables["services"].join(
            aggregate_status_log(tables["status_log"]), "service_id"
        )
    )


def phase_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the seconds each service spent in assignment, incidents, pickup, delivery and closing."""
    return service_lifecycles(spark, source).select("service_id", *DURATIONS)
