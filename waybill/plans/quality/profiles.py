"""Data profiling: null counts, key ranges, and frequent values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    hour,
    isnotnull,
    to_date,
    when,
)

from waybill.functions import clock
from waybill.functions.durations import format_duration
from waybill.functions.labels import day_period
from waybill.operators import profiling
from waybill.operators.groups import first_n_per_group
from waybill.operators.numbering import number_rows
from waybill.operators.shaping import union_all, union_labeled
from waybill.plans.lifecycle import (
    DURATIONS,
    Status,
    event_second,
    event_time,
    has_status,
    get_services_with_milestones,
)
from waybill.plans.warehouse.model import SNAPSHOT
from waybill.plans.warehouse.store import open_warehouse
from waybill.sources.operational import Source, Tables, open_source

# Tables that are loaded from the source and can therefore inherit its missing values.
PROFILED_TABLES = (
    "dim_customer",
    "dim_courier",
    "dim_site",
    "dim_incident",
    "dim_status",
    SNAPSHOT,
)

# Exclusive upper bounds in seconds; a delay is assigned to the first matching bucket.
DELAY_BUCKETS = {
    "early": 0,
    "minute": clock.SECONDS_PER_MINUTE,
    "hour": clock.SECONDS_PER_HOUR,
    "day": clock.SECONDS_PER_DAY,
    "week": clock.SECONDS_PER_WEEK,
}


def _count_service_statuses(tables: Tables) -> DataFrame:
    """Count ``log_rows`` per known service and status code, joined to the service's columns.

    Aggregating before the join limits it to a few rows per service, regardless of log volume.
    """
    grouped_log = tables["status_log"].groupBy("service_id", "status_id")
    return grouped_log.agg(count("*").alias("log_rows")).join(
        tables["services"], "service_id"
    )


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Report type, non-null count and null count per column of the extracted dimensions and snapshot."""
    warehouse = open_warehouse(spark, source)
    profiles = {
        name: profiling.compute_column_profile(warehouse[name])
        for name in PROFILED_TABLES
    }
    return union_labeled(profiles, "table_name")


def profile_key_range(spark: SparkSession, source: Source) -> DataFrame:
    """Report the known services' log row count, and the cardinality and range of its four keys."""
    keys = ["service_id", "customer_id", "courier_id", "status_id"]
    return profiling.profile_keys(
        _count_service_statuses(open_source(spark, source)), keys, "log_rows"
    )


def value_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences of each status code, incident count and courier active flag, sorted by value."""
    tables = open_source(spark, source)
    # Grouping sets sum the counts per status and per service in a single pass.
    is_status_group = grouping("service_id") == 1
    incident_rows = when(has_status(Status.INCIDENT), col("log_rows")).when(
        has_status(*Status), 0
    )
    log_counts = (
        _count_service_statuses(tables)
        .groupingSets([["status_id"], ["service_id"]], "status_id", "service_id")
        .agg(
            when(is_status_group, "status_id")
            .otherwise("incident_count")
            .alias("column_name"),
            when(is_status_group, col("status_id"))
            .otherwise(F.sum(incident_rows))
            .alias("value"),
            when(is_status_group, F.sum("log_rows")).otherwise(1).alias("rows"),
        )
    )
    active_flags = tables["couriers"].selectExpr(
        "'active' AS column_name", "active AS value", "1L AS rows"
    )
    value = col("value")
    value_columns = [
        value.cast("long").alias("rank"),
        value.cast("string").alias("value_text"),
    ]
    return (
        union_all(
            df.select("column_name", *value_columns, "rows")
            for df in (log_counts, active_flags)
        )
        .filter(isnotnull("rank"))
        .groupBy("column_name", "rank", "value_text")
        .agg(F.sum("rows").alias("occurrences"))
        .orderBy("column_name", "rank")
        .drop("rank")
    )


def commonest_durations(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return the ``n`` most frequent values of each duration, to expose missing and constant times."""
    durations = open_warehouse(spark, source).lifecycles().select(*DURATIONS).fillna(0)
    return profiling.find_most_frequent_values(durations, durations.columns, n).select(
        "column_name",
        "value_rank",
        format_duration(col("value")).alias("duration_text"),
        "occurrences",
    )


def repeated_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Count the known services that logged each status code more than once."""
    return (
        _count_service_statuses(open_source(spark, source))
        .filter(isnotnull("status_id") & (col("log_rows") > 1))
        .groupBy("status_id")
        .agg(count("*").alias("services"))
        .orderBy("status_id")
    )


def longest_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full log of the known service with the most rows, numbered chronologically."""
    tables = open_source(spark, source)
    log = tables["status_log"]
    top_services = (
        log.groupBy("service_id")
        .count()
        .join(tables["services"], "service_id", "semi")
        .orderBy(desc("count"), "service_id")
        .take(1)
    )
    history = log.filter(
        col("service_id").isin([row.service_id for row in top_services])
    ).select("service_id", "status_id", event_time().alias("event_at"))
    numbered = number_rows(history, ["event_at", "status_id"], "row_position")
    return numbered.select("service_id", "row_position", "status_id", "event_at")


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count log rows by arrival month and delay bucket, to size the incremental lookback window."""
    delay = col("delay_s")
    bucket = when(delay.isNull(), "untimed")
    for name, upper_bound in DELAY_BUCKETS.items():
        bucket = bucket.when(delay < upper_bound, name)
    logged_at = col("logged_at")
    return (
        open_source(spark, source)["status_log"]
        .select(
            clock.month_start(logged_at).alias("month_start"),
            (clock.to_wall_second(logged_at) - event_second()).alias("delay_s"),
        )
        .groupBy("month_start", bucket.otherwise("later").alias("delay_band"))
        .agg(count("*").alias("log_rows"), F.max(delay).alias("max_delay_s"))
    )


def spot_check_services(spark: SparkSession, source: Source, n: int = 3) -> DataFrame:
    """Return the first ``n`` services per date and day period, as a deterministic review sample."""
    started_services = get_services_with_milestones(
        open_source(spark, source), "started_at"
    ).select(
        to_date("started_at").alias("start_date"),
        day_period(hour("started_at")).alias("day_period"),
        "service_id",
        "started_at",
    )
    group_keys = ["start_date", "day_period"]
    sample = first_n_per_group(
        started_services, group_keys, ["started_at", "service_id"], n, "row_position"
    )
    return sample.select(*group_keys, "row_position", "service_id", "started_at")
