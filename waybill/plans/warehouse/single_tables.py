"""Jobs that load a single table and return the stored result.

Upstream tables are reused if they exist in ``target`` and loaded otherwise. Stored facts that
reference the table's keys are reloaded with it. ``target`` defaults to a new work directory.

An existing warehouse keeps its calendar and link strategy. Only the ``_by_service`` jobs specify
a link strategy, which switches the warehouse to it.
"""

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.warehouse.model import DAILY, HOURLY, INCIDENTS, SNAPSHOT, Link
from waybill.plans.warehouse.refresh import load_table
from waybill.sources.operational import Source


def dim_customer(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load one row per customer account, with its type and city names. Text is left unchanged."""
    return load_table(spark, source, "dim_customer", target)


def dim_courier(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load one row per courier, active or not, with a placeholder for a missing operating city."""
    return load_table(spark, source, "dim_courier", target)


def dim_site(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load one row per site with a matching city and department."""
    return load_table(spark, source, "dim_site", target)


def dim_incident(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load one row per incident report. This dimension grows like a fact table."""
    return load_table(spark, source, "dim_incident", target)


def dim_status(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load one row per listed lifecycle status code."""
    return load_table(spark, source, "dim_status", target)


def fact_service_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load one row per logged service, with its milestones, phase durations and dimension keys."""
    return load_table(spark, source, SNAPSHOT, target)


def fact_service_hourly(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load demand by hour of day, joining services to sites on ``customer_id = site_id``."""
    return load_table(spark, source, HOURLY, target)


def fact_service_daily(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load daily demand, joining services to sites on ``customer_id = site_id``."""
    return load_table(spark, source, DAILY, target)


def fact_service_incident(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load one row per incident and service, joined on ``incident_id = customer_id``."""
    return load_table(spark, source, INCIDENTS, target)


def fact_service_hourly_by_service(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load demand by hour of day, attributing each service to the site that requested it."""
    return load_table(spark, source, HOURLY, target, Link.SERVICE)


def fact_service_daily_by_service(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load daily demand, attributing each service to the site that requested it."""
    return load_table(spark, source, DAILY, target, Link.SERVICE)


def fact_service_incident_by_service(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load one row per incident that matches a service, with that service's customer."""
    return load_table(spark, source, INCIDENTS, target, Link.SERVICE)
