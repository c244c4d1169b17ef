"""Customer analytics: demand by location and sector, cohort retention, and duplicate accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    months_between,
    to_date,
    trim,
    try_divide,
)

from waybill.functions.clock import SECONDS_PER_MINUTE, month_start
from waybill.functions.durations import measured
from waybill.functions.numbers import percent
from waybill.functions.text import ascii_lower
from waybill.operators.components import connected_components
from waybill.operators.groups import with_group_stats
from waybill.operators.joins import HotKeys, join_lookup
from waybill.operators.profiling import sum_or_zero
from waybill.operators.shaping import explode_records, create_label_df
from waybill.operators.windows import join_as_of
from waybill.plans.lifecycle import get_services_with_milestones
from waybill.plans.maintenance.customers import build_customer_versions
from waybill.plans.warehouse.dimensions import build_site_rows
from waybill.plans.warehouse.facts import build_demand_rows
from waybill.plans.warehouse.model import Link
from waybill.plans.warehouse.store import LiveWarehouse
from waybill.runtime import materialize
from waybill.sources.operational import Source, open_source

# Accounts that match on any of these columns belong to the same firm.
IDENTIFIER_COLUMNS = ("tax_id", "email", "phone")


def location_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up demand, customers, incidents and mean delivery minutes by site, city and department.

    Services are attributed to the requesting site. A grand total row is included even with no services.
    """
    warehouse = LiveWarehouse(spark, source)
    tables = warehouse.source
    delivery_s = measured(col("delivery_s"))
    site_customer_stats = (
        build_demand_rows(tables, warehouse, Link.SERVICE)
        .groupBy("site_id", "customer_key")
        .agg(
            count("*").alias("services"),
            count_if(col("incident_count") > 0).alias("with_incidents"),
            F.sum(delivery_s.cast("double")).alias("delivery_s"),
            count(delivery_s).alias("deliveries"),
        )
    )
    sites = build_site_rows(tables["sites"], tables["cities"], tables["departments"])
    areas = explode_records(
        {"area_level": level, "area_id": area_id, "area_name": name}
        for level, area_id, name in (
            ("site", col("site_id"), col("site_name")),
            ("city", col("city_id"), col("site_city")),
            ("department", col("department_id"), col("site_department")),
            ("total", None, None),
        )
    )
    mean_delivery_s = try_divide(F.sum("delivery_s"), F.sum("deliveries"))
    return (
        join_lookup(
            site_customer_stats,
            sites,
            "site_id",
            "inner",
            HotKeys(tables["services"], "site_id"),
        )
        .select(*site_customer_stats.columns, areas)
        .unionByName(
            create_label_df(spark, "area_level", ["total"]), allowMissingColumns=True
        )
        .groupBy("area_level", "area_id", "area_name")
        .agg(
            sum_or_zero("services").alias("services"),
            count_distinct("customer_key").alias("customers"),
            sum_or_zero("with_incidents").alias("with_incidents"),
            (mean_delivery_s / SECONDS_PER_MINUTE).alias("avg_delivery_min"),
        )
    )


def demand_by_sector(spark: SparkSession, source: Source) -> DataFrame:
    """Count services per month and customer sector, using the sector as of each service's start.

    The point-in-time join keeps earlier months unchanged when a customer is reclassified.
    """
    tables = open_source(spark, source)
    request_counts = (
        get_services_with_milestones(tables, "started_at")
        .groupBy("customer_id", "started_at")
        .count()
    )
    sector_history = build_customer_versions(
        tables["customers"], tables["customer_edits"]
    ).select("customer_id", col("valid_from").alias("started_at"), "sector")
    day = to_date("started_at")
    return (
        join_as_of(
            materialize(request_counts),
            sector_history,
            by=["customer_id"],
            time="started_at",
            block=day,
        )
        .groupBy(month_start(day).alias("month_start"), "sector")
        .agg(F.sum("count").alias("services"))
    )


def customer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    active_months = (
        get_services_with_milestones(open_source(spark, source), "started_at")
        .filter(isnotnull("customer_id"))
        .select("customer_id", month_start(col("started_at")).alias("month"))
        .distinct()
    )
    # Partitions in both windows have one row per month, so large customers or cohorts cause no skew.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    months_later = F.round(months_between("month", "cohort_month")).cast("int")
    return (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("customers"))
        .withColumn("retained_pct", percent(col("customers"), cohort_size))
    )


def build_shared_identifier_edges(customers: DataFrame) -> DataFrame:
    """Build edges from each account to the smallest account id sharing each of its identifiers.

    A value shared by n accounts produces n edges rather than one per pair.
    """
    identifiers = explode_records(
        {"kind": column, "value": ascii_lower(trim(column))}
        for column in IDENTIFIER_COLUMNS
    )
    identifier_values = customers.select("customer_id", identifiers).filter(
        col("value") != ""
    )
    edges = with_group_stats(
        identifier_values, ["kind", "value"], b=F.min("customer_id")
    )
    return edges.select(col("customer_id").alias("a"), "b")


def customer_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into firms: connected components over shared tax id, email or phone.

    Each account gets ``group_id``, the firm's smallest account id, and its account and service counts.
    """
    tables = open_source(spark, source)
    components = connected_components(
        build_shared_identifier_edges(tables["customers"])
    )
    service_counts = (
        tables["services"].groupBy("customer_id").agg(count("*").alias("services"))
    )
    accounts = materialize(
        tables["customers"]
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .join(service_counts, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("firm"),
            "services",
        )
    )
    return with_group_stats(
        accounts,
        ["firm"],
        group_id=F.min("customer_id"),
        group_size=count("*"),
        group_services=sum_or_zero("services"),
    ).drop("firm", "services")
