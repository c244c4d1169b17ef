"""Service demand reports by time period, customer and site."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from waybill.functions.labels import month_name, weekday_name
from waybill.functions.numbers import percent_label, rounded_ratio
from waybill.operators.groups import top_rank_per_group
from waybill.operators.joins import resolve_keys
from waybill.plans.warehouse.facts import with_calendar
from waybill.plans.warehouse.model import BY_SERVICE_OPTIONS, DAILY, HOURLY
from waybill.plans.warehouse.store import Warehouse, open_warehouse
from waybill.runtime import materialize
from waybill.sources.operational import Source


def _read_daily_demand(spark: SparkSession, source: Source) -> DataFrame:
    warehouse = open_warehouse(spark, source)
    return with_calendar(warehouse[DAILY], warehouse)


def _with_customer_and_site_names(
    df: DataFrame, warehouse: Warehouse, census: DataFrame | None = None
) -> DataFrame:
    """Add the customer and site IDs and names."""
    lookups = {
        f"{dimension}_key": warehouse.names_of(dimension)
        for dimension in ("customer", "site")
    }
    return resolve_keys(df, lookups, census)


def _count_services(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(count("*").alias("services"))


def _format_share(*partition_cols: str) -> Column:
    """Format ``services`` as a percentage of the window total. Use on a few dozen rows at most."""
    total = F.sum("services").over(Window.partitionBy(*partition_cols))
    return percent_label(col("services"), total).alias("share_label")


def demand_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly service counts and their share of the year, in calendar order."""
    return (
        _count_services(_read_daily_demand(spark, source), "year", "month")
        .select(
            "*", month_name(col("month")).alias("month_name"), _format_share("year")
        )
        .orderBy("year", "month")
        .select("year", "month_name", "services", "share_label")
    )


def demand_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Return the service count, share and mean ``service_count`` per weekday, Monday first."""
    return (
        _read_daily_demand(spark, source)
        .groupBy("weekday")
        .agg(count("*").alias("services"), F.sum("service_count").alias("counted"))
        .select(
            "weekday",
            weekday_name(col("weekday")).alias("weekday_name"),
            "services",
            _format_share(),
            rounded_ratio(col("counted"), col("services")).alias("avg_service_count"),
        )
        .orderBy("weekday")
        .drop("weekday")
    )


def demand_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Return service counts per start hour and their share of the total, busiest first."""
    warehouse = open_warehouse(spark, source)
    counts = _count_services(warehouse[HOURLY], "hour_key")
    return (
        counts.join(broadcast(warehouse["dim_hour"]), "hour_key")
        .select("hour", "day_period", "services", _format_share())
        .orderBy(desc("services"), "hour")
    )


def customer_monthly_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count services per customer and month, ordered by customer ID, year and month."""
    warehouse = open_warehouse(spark, source)
    demand_df = with_calendar(warehouse[HOURLY], warehouse)
    counts = _count_services(demand_df, "customer_key", "year", "month")
    return (
        counts.join(warehouse.names_of("customer"), "customer_key")
        .orderBy("customer_id", "year", "month")
        .withColumn("month_name", month_name(col("month")))
        .select("customer_id", "customer_name", "year", "month_name", "services")
    )


def top_site_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's top sites (with ties) and their share of its services, busiest first."""
    warehouse = open_warehouse(spark, source)
    counts = materialize(_count_services(warehouse[HOURLY], "customer_key", "site_key"))
    totals = counts.groupBy("customer_key").agg(
        F.sum("services").alias("customer_services")
    )
    top_sites = top_rank_per_group(counts, ["customer_key"], "services").join(
        totals, "customer_key"
    )
    return (
        _with_customer_and_site_names(top_sites, warehouse, census=counts)
        .select(
            "customer_id",
            "customer_name",
            "site_id",
            "site_name",
            col("services").alias("site_services"),
            "customer_services",
            percent_label(col("services"), col("customer_services")).alias(
                "share_label"
            ),
        )
        .orderBy(desc("site_services"), "customer_id", "site_id")
    )


def top_site_per_customer_by_service(spark: SparkSession, source: Source) -> DataFrame:
    """Run :func:`top_site_per_customer` using each service's actual requesting site."""
    return top_site_per_customer(
        spark, open_warehouse(spark, source, BY_SERVICE_OPTIONS)
    )


def customer_site_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count services per customer and site name, busiest first. Identical names are combined."""
    warehouse = open_warehouse(spark, source)
    counts = materialize(_count_services(warehouse[DAILY], "customer_key", "site_key"))
    return (
        _with_customer_and_site_names(counts, warehouse)
        .groupBy("customer_name", "site_name")
        .agg(F.sum("services").alias("services"))
        .orderBy(desc("services"), "customer_name", "site_name")
    )


def customer_site_demand_by_service(spark: SparkSession, source: Source) -> DataFrame:
    """Run :func:`customer_site_demand` using each service's actual requesting site."""
    return customer_site_demand(
        spark, open_warehouse(spark, source, BY_SERVICE_OPTIONS)
    )


def daily_rows_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily fact rows per weekday number, Monday (0) first."""
    return _count_services(_read_daily_demand(spark, source), "weekday").orderBy(
        "weekday"
    )
