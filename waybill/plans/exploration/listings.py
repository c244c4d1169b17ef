"""Row-level operational reports: contact lists, audit listings and data extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, to_date, when

from waybill.functions.labels import fill_unspecified
from waybill.operators.joins import HotKeys, join_lookup, resolve_keys
from waybill.operators.numbering import number_rows
from waybill.plans.lifecycle import (
    STAGES,
    aggregate_status_log,
    get_services_with_milestones,
)
from waybill.plans.warehouse.facts import with_calendar, with_dimension_keys
from waybill.plans.warehouse.model import BY_SERVICE_OPTIONS, DAILY, DEFAULT_OPTIONS
from waybill.plans.warehouse.refresh import load_tables
from waybill.plans.warehouse.store import open_warehouse
from waybill.runtime import materialize
from waybill.sources.operational import Source, open_source


def customer_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's contact details, with columns renamed for a mailing list."""
    return open_source(spark, source)["customers"].select(
        col("customer_id").alias("account"),
        col("customer_name").alias("company"),
        col("contact_name").alias("contact"),
        "email",
        "phone",
    )


def site_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each site's name, address and city, filling missing text with a placeholder."""
    tables = open_source(spark, source)
    text_columns = ("site_name", "address", "city_name")
    return join_lookup(tables["sites"], tables["cities"], "city_id").select(
        "site_id",
        *(fill_unspecified(col(column)).alias(column) for column in text_columns)
    )


def courier_roster(
    spark: SparkSession, source: Source, load_date: date = DEFAULT_OPTIONS.load_date
) -> DataFrame:
    """Return couriers whose employment period covers ``load_date``, adding it as a column."""
    roster_date = col("load_date")
    return (
        open_source(spark, source)["couriers"]
        .withColumn("load_date", lit(load_date))
        .filter(
            roster_date.between(
                coalesce("joined_on", roster_date), coalesce("left_on", roster_date)
            )
        )
        .select("courier_id", "city_id", "active", "load_date")
    )


def services_outside_employment(spark: SparkSession, source: Source) -> DataFrame:
    """Return services assigned on a date outside the courier's employment period."""
    tables = open_source(spark, source)
    assigned_df = get_services_with_milestones(tables, "assigned_at")
    courier_hot_keys = HotKeys(tables["services"], "courier_id")
    assigned_date = to_date("assigned_at")
    return (
        join_lookup(
            assigned_df, tables["couriers"], "courier_id", "inner", courier_hot_keys
        )
        .filter((assigned_date < col("joined_on")) | (assigned_date > col("left_on")))
        .select("service_id", "courier_id", "assigned_at", "joined_on", "left_on")
    )


def service_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return the furthest lifecycle stage each service has reached, or ``unknown``."""
    tables = open_source(spark, source)
    state = lit("unknown")
    for stage, milestone in STAGES.items():
        state = when(isnotnull(milestone), stage).otherwise(state)
    milestones_df = tables["services"].join(
        aggregate_status_log(tables["status_log"]), "service_id", "left"
    )
    return milestones_df.select("service_id", state.alias("state"))


def status_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw status log rows of known services, with their customer and courier IDs."""
    tables = open_source(spark, source)
    services_df = tables["services"].select("service_id", "customer_id", "courier_id")
    return join_lookup(tables["status_log"], services_df, "service_id", "inner").select(
        *services_df.columns, "status_id", "status_date", "status_time"
    )


def named_services(spark: SparkSession, source: Source) -> DataFrame:
    """Return each service with its customer and site names, which are null if unmatched."""
    tables = open_source(spark, source)
    name_lookups = {
        "customer_id": tables["customers"].select("customer_id", "customer_name"),
        "site_id": tables["sites"].select("site_id", "site_name"),
    }
    return resolve_keys(tables["services"], name_lookups).select(
        "service_id", "customer_id", "customer_name", "site_id", "site_name"
    )


def billing_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number closed services by closing time, in the gapless sequence that invoicing requires."""
    closed_df = get_services_with_milestones(open_source(spark, source), "closed_at")
    billing_df = materialize(closed_df.select("service_id", "customer_id", "closed_at"))
    return number_rows(billing_df, ["closed_at", "service_id"], "sequence_number")


def service_dimension_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer, courier and site surrogate keys for all services, with or without log rows."""
    tables = open_source(spark, source)
    warehouse = load_tables(spark, tables, ["dim_customer", "dim_courier", "dim_site"])
    natural_keys = ("customer_id", "courier_id", "site_id")
    keyed_df = with_dimension_keys(tables["services"], warehouse, *natural_keys)
    return keyed_df.select("service_id", "customer_key", "courier_key", "site_key")


def flat_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Denormalize the daily fact with its dimension attributes, for tools that need one table."""
    warehouse = open_warehouse(spark, source, BY_SERVICE_OPTIONS)
    dimension_lookups = {
        "customer_key": warehouse["dim_customer"].select(
            "customer_key", "customer_name", "sector"
        ),
        "site_key": warehouse["dim_site"].select("site_key", "site_name", "site_city"),
    }
    demand_df = with_calendar(warehouse[DAILY], warehouse)
    return resolve_keys(demand_df, dimension_lookups, warehouse.demand_census()).select(
        "service_id", "date", "customer_name", "sector", "site_name", "site_city"
    )
