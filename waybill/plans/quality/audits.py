"""Data-quality audits, and reconciliation of the rows dropped during warehouse loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from waybill.operators import profiling
from waybill.operators.constraints import count_violations, count_orphan_keys
from waybill.operators.groups import with_group_stats
from waybill.operators.joins import flag_membership, resolve_keys
from waybill.operators.shaping import explode_records, union_labeled
from waybill.plans.lifecycle import (
    STAGES,
    Status,
    aggregate_status_log,
    has_status,
    service_milestones,
)
from waybill.plans.warehouse.facts import (
    get_key_mapping,
    with_dimension_keys,
    with_start_date_and_hour,
)
from waybill.plans.warehouse.model import TABLES, Link
from waybill.plans.warehouse.refresh import open_or_load_warehouse
from waybill.plans.warehouse.store import LiveWarehouse, open_warehouse
from waybill.runtime import materialize
from waybill.sources.operational import Source, open_source

# Maps each operational table to its {foreign key column: referenced table}.
SOURCE_FOREIGN_KEYS = {
    "status_log": {"service_id": "services", "status_id": "statuses"},
    "services": {
        "customer_id": "customers",
        "courier_id": "couriers",
        "site_id": "sites",
    },
    "incidents": {"service_id": "services", "courier_id": "couriers"},
    "customers": {"customer_type_id": "customer_types", "city_id": "cities"},
    "couriers": {"city_id": "cities"},
    "sites": {"city_id": "cities"},
    "cities": {"department_id": "departments"},
}


def milestone_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count the services with and without each milestone, in lifecycle order."""
    milestones = {
        "started": "started_at",
        "assigned": "assigned_at",
        "incident": "first_incident_at",
        "picked_up": "picked_up_at",
        "delivered": "delivered_at",
        "closed": "closed_at",
    }
    lifecycles = open_warehouse(spark, source).lifecycles()
    return profiling.compute_completeness(lifecycles, milestones, "milestone")


def sequence_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find each service's pairs of consecutive milestones that are out of chronological order."""
    lifecycles = open_warehouse(spark, source).lifecycles()
    return profiling.find_sequence_violations(lifecycles, "service_id", STAGES)


def join_row_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count snapshot rows before and after each dimension lookup, along with unmatched rows."""
    warehouse = LiveWarehouse(spark, source)
    natural_keys = {
        "dim_date": "date",
        "dim_customer": "customer_id",
        "dim_courier": "courier_id",
        "dim_hour": "hour",
    }
    steps = [
        profiling.LookupStep(name, warehouse[name], join_key)
        for name, join_key in natural_keys.items()
    ]
    services = with_start_date_and_hour(service_milestones(spark, warehouse.source))
    return profiling.audit_lookup_joins(
        materialize(services.select(*natural_keys.values())), steps
    )


def constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each key, not-null and length constraint in the warehouse.

    Given an operational source instead of a warehouse, the tables are first built with auditing
    disabled so that a violation does not abort the load.
    """
    tables = dict(open_or_load_warehouse(spark, source, TABLES, audited=False))
    checks = {
        name: count_violations(tables[name], TABLES[name], tables) for name in TABLES
    }
    return union_labeled(checks, "table_name")


def source_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned source foreign keys, which a load would drop or leave unresolved."""
    tables = open_source(spark, source)
    checks = {
        name: count_orphan_keys(
            tables[name],
            {column: tables[parent] for column, parent in foreign_keys.items()},
        )
        for name, foreign_keys in SOURCE_FOREIGN_KEYS.items()
    }
    return union_labeled(checks, "table_name")


def incident_source_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each service has log rows, a logged incident status, and an incident report."""
    tables = open_source(spark, source)
    log_flags = flag_membership(
        tables["services"].select("service_id"),
        tables["status_log"],
        "service_id",
        has_log=lit(True),
        has_incident_status=has_status(Status.INCIDENT),
    )
    return flag_membership(
        log_flags, tables["incidents"], "service_id", has_incident_report=lit(True)
    )


def duplicate_incident_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate reports by service, time, courier and description, with the original's id."""
    dedup_keys = ["service_id", "occurred_at", "courier_id", "description"]
    reports = open_source(spark, source)["incidents"].dropna(
        subset=["service_id", "occurred_at"]
    )
    return (
        with_group_stats(reports, dedup_keys, original_id=F.min("incident_id"))
        .filter(col("incident_id") > col("original_id"))
        .select("incident_id", "service_id", "original_id")
    )


def service_dropout_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count services loaded into the demand facts or dropped, by link strategy and drop reason."""
    warehouse = LiveWarehouse(spark, source)
    site_keys = get_key_mapping(warehouse, "site_id")
    keyed_services = resolve_keys(
        warehouse.source["services"].withColumn("namesake_id", col("customer_id")),
        {
            "customer_id": get_key_mapping(warehouse, "customer_id"),
            "courier_id": get_key_mapping(warehouse, "courier_id"),
            "namesake_id": site_keys.toDF("namesake_id", "namesake_key"),
            "site_id": site_keys,
        },
    )
    milestones = keyed_services.join(
        aggregate_status_log(warehouse.source["status_log"]), "service_id", "left"
    )
    services = with_dimension_keys(
        with_start_date_and_hour(milestones), warehouse, "date"
    )

    records = []
    for strategy, site_key in (
        (Link.REFERENCE, "namesake_key"),
        (Link.SERVICE, "site_key"),
    ):
        # The first of these columns that is null determines a service's drop reason.
        required_columns = {
            "not_logged": "incident_count",
            "never_started": "started_at",
            "outside_calendar": "date_key",
            "no_customer": "customer_key",
            "no_courier": "courier_key",
            "no_site": site_key,
        }
        outcomes, is_valid = {}, lit(True)
        for outcome, column in required_columns.items():
            outcomes[outcome] = is_valid & isnull(column)
            is_valid &= isnotnull(column)
        records += [
            {
                "link_mode": strategy.value,
                "outcome": outcome,
                "services": count_if(condition),
            }
            for outcome, condition in {**outcomes, "loaded": is_valid}.items()
        ]
    return services.select(explode_records(records))
