"""Service flow analytics: status transitions, backlog and incident timelines."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    desc,
    element_at,
    greatest,
    isnotnull,
    lit,
    shiftleft,
    shiftright,
    size,
    to_date,
    when,
)

from waybill.functions.clock import elapsed_signed, from_wall_second, to_wall_second
from waybill.operators.groups import (
    first_per_group,
    collect_sorted_list,
    collect_sorted_pages,
    top_k,
)
from waybill.operators.joins import HotKeys, join_lookup
from waybill.operators.shaping import explode_records
from waybill.operators.windows import max_before, with_running_aggregates
from waybill.plans.lifecycle import (
    STAGES,
    Status,
    milestone_aggregates,
    service_milestones,
    get_services_with_milestones,
    get_timed_events,
    with_customer_and_courier,
)
from waybill.plans.warehouse.dimensions import build_date_dimension
from waybill.plans.warehouse.model import DEFAULT_OPTIONS
from waybill.runtime import materialize
from waybill.sources.operational import Source, open_source

# A tick packs a time in seconds and a status code into one BIGINT that sorts by time, then by code.
_STATUS_BITS = 3
_STATUS_MASK = 2**_STATUS_BITS - 1
_BLOCK_BITS = 16 + _STATUS_BITS


def _encode_tick(second: Column, status_code: Column | int) -> Column:
    return (shiftleft(second, _STATUS_BITS) + status_code).alias("tick")


def _decode_second(tick_column: str) -> Column:
    return shiftright(tick_column, _STATUS_BITS)


def _decode_status(tick_column: str) -> Column:
    return col(tick_column).bitwiseAND(_STATUS_MASK)


def _get_event_ticks(log: DataFrame, statuses: Iterable[Status]) -> DataFrame:
    events = get_timed_events(log, statuses)
    return events.select("service_id", _encode_tick(col("second"), col("status_id")))


def _with_previous_tick(ticks: DataFrame, candidate: Column) -> DataFrame:
    """Deduplicate each service's ticks and add the latest preceding ``candidate`` as ``previous``.

    Each service's timeline is partitioned into blocks of about 18 hours.
    """
    return with_running_aggregates(
        materialize(ticks.distinct()),
        by=["service_id"],
        order="tick",
        block=shiftright("tick", _BLOCK_BITS),
        previous=max_before(candidate),
    )


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute transition counts, service counts and wait times per pair of consecutive statuses."""
    tables = open_source(spark, source)
    wait_s = _decode_second("tick") - _decode_second("previous")
    service_transitions = (
        _with_previous_tick(_get_event_ticks(tables["status_log"], Status), col("tick"))
        .filter(isnotnull("previous"))
        .groupBy(
            "service_id",
            _decode_status("previous").alias("from_status"),
            _decode_status("tick").alias("to_status"),
        )
        .agg(
            count("*").alias("moves"),
            F.sum(wait_s).alias("waited"),
            F.max(wait_s).alias("longest"),
        )
    )
    return (
        service_transitions.join(tables["services"].select("service_id"), "service_id")
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("moves").alias("transitions"),
            count("*").alias("services"),
            (F.sum(col("waited").cast("double")) / F.sum("moves")).alias("avg_wait_s"),
            F.max("longest").alias("max_wait_s"),
        )
    )


def incident_status_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return the service's status as of each incident report, with its start and elapsed time.

    Reports are unioned into the service's timeline and take the latest preceding non-incident
    status, which avoids joining each report to every log row of its service.
    """
    tables = open_source(spark, source)
    log = tables["status_log"]
    reports = tables["incidents"].select(
        "incident_id",
        "service_id",
        _encode_tick(to_wall_second(col("occurred_at")), _STATUS_MASK),
    )
    probes = reports.select("service_id", "tick").dropna()
    reported_services = probes.select("service_id").distinct()
    ticks = _get_event_ticks(log, set(Status) - {Status.INCIDENT})
    stage_ticks = join_lookup(
        ticks, reported_services, "service_id", "semi", HotKeys(log, "service_id")
    )

    is_probe = _decode_status("tick") == _STATUS_MASK
    timeline = _with_previous_tick(
        stage_ticks.unionByName(probes), when(~is_probe, col("tick"))
    )
    return join_lookup(
        reports, timeline.filter(is_probe), ["service_id", "tick"]
    ).select(
        "incident_id",
        "service_id",
        _decode_status("previous").alias("status_id"),
        from_wall_second(_decode_second("previous")).alias("status_since"),
        (_decode_second("tick") - _decode_second("previous")).alias("waited_s"),
    )


def open_backlog_daily(
    spark: SparkSession,
    source: Source,
    first_day: date = DEFAULT_OPTIONS.first_day,
    last_day: date = DEFAULT_OPTIONS.last_day,
) -> DataFrame:
    """Count open services by phase at the end of each day.

    Services are not exploded into one row per open day. Each is counted once per stage, on the day
    it first reached that stage or a later one, and the backlog is a difference of running totals.
    """
    milestones = list(STAGES.values())
    stage_dates = explode_records(
        {"stage": stage, "date": to_date(array_min(array(*milestones[index:])))}
        for index, stage in enumerate(STAGES)
    )
    daily_counts = (
        service_milestones(spark, source)
        .select(stage_dates)
        .filter(col("date") <= last_day)
        .groupBy(greatest("date", lit(first_day)).alias("date"))
        .agg(*(count_if(col("stage") == stage).alias(stage) for stage in STAGES))
    )
    running_totals = {
        stage: F.sum(stage).over(Window.orderBy("date")) for stage in STAGES
    }
    return (
        build_date_dimension(spark, first_day, last_day)
        .join(daily_counts, "date", "left")
        .fillna(0, list(STAGES))
        .select(
            col("date").alias("backlog_date"),
            (running_totals["started"] - running_totals["assigned"]).alias(
                "awaiting_assignment"
            ),
            (running_totals["assigned"] - running_totals["picked_up"]).alias(
                "awaiting_pickup"
            ),
            (running_totals["picked_up"] - running_totals["delivered"]).alias(
                "in_transit"
            ),
            (running_totals["delivered"] - running_totals["closed"]).alias(
                "awaiting_closing"
            ),
            (running_totals["started"] - running_totals["closed"]).alias(
                "open_services"
            ),
        )
    )


def started_versus_closed(spark: SparkSession, source: Source) -> DataFrame:
    """Count started and closed services per day, customer and courier, with null instead of zero.

    Null customer and courier ids match each other, producing one row rather than two. Equivalent to
    a null-safe full outer join of the two counts, computed by aggregation in one pass over the log.
    """
    tables = open_source(spark, source)
    stages = ("started", "closed")
    events = get_timed_events(tables["status_log"], [Status.STARTED, Status.CLOSED])
    milestones = events.groupBy("service_id").agg(
        *milestone_aggregates([STAGES[s] for s in stages])
    )
    stage_dates = explode_records(
        {"stage": stage, "activity_date": to_date(STAGES[stage])} for stage in stages
    )
    return (
        with_customer_and_courier(milestones, tables["services"])
        .select("customer_id", "courier_id", stage_dates)
        .filter(isnotnull("activity_date"))
        .groupBy("activity_date", "customer_id", "courier_id")
        .agg(
            *(F.sum(when(col("stage") == s, 1)).alias(f"{s}_services") for s in stages)
        )
    )


def slowest_services(spark: SparkSession, source: Source, k: int = 100) -> DataFrame:
    """Return the ``k`` services with the longest start-to-close time, breaking ties by smaller id."""
    total_s = elapsed_signed(col("started_at"), col("closed_at"))
    completed = get_services_with_milestones(
        open_source(spark, source), "started_at", "closed_at"
    ).select("service_id", "customer_id", "courier_id", total_s.alias("total_s"))
    return top_k(completed, [desc("total_s"), "service_id"], k, "row_position")


def incident_timelines(spark: SparkSession, source: Source) -> DataFrame:
    """Collect each known service's sorted incident times from the log, with count, first and last."""
    tables = open_source(spark, source)
    incidents = get_timed_events(tables["status_log"], [Status.INCIDENT])
    timelines = collect_sorted_list(
        incidents, ["service_id"], "event_at", "incident_times"
    )
    return _with_timeline_summary(
        timelines.join(tables["services"].select("service_id"), "service_id")
    )


def incident_timeline_pages(
    spark: SparkSession, source: Source, page_size: int = 1000
) -> DataFrame:
    """Collect each known service's sorted incident times, paginated to keep row size bounded."""
    tables = open_source(spark, source)
    incidents = get_timed_events(tables["status_log"], [Status.INCIDENT])
    matched_incidents = join_lookup(
        incidents, tables["services"].select("service_id"), "service_id", "semi"
    )
    day = to_date("event_at")
    pages = collect_sorted_pages(
        matched_incidents,
        ["service_id"],
        "event_at",
        "incident_times",
        size=page_size,
        block=day,
    )
    return _with_timeline_summary(pages)


def _with_timeline_summary(timelines: DataFrame) -> DataFrame:
    times = col("incident_times")
    return timelines.select(
        "*",
        size(times).cast("long").alias("timed_incidents"),
        element_at(times, 1).alias("first_incident_at"),
        element_at(times, -1).alias("last_incident_at"),
    )


def first_incident_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first non-null time, courier, type and description among each service's reports."""
    incidents = open_source(spark, source)["incidents"].filter(isnotnull("service_id"))
    detail_columns = ["occurred_at", "courier_id", "incident_type_id", "description"]
    return first_per_group(
        incidents, ["service_id"], ["occurred_at", "incident_id"], detail_columns
    )
