"""Build the seven dimensions. The loader adds the load date and any missing surrogate keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from waybill.functions.clock import date_parts
from waybill.functions.labels import day_period, fill_unspecified
from waybill.operators.joins import join_lookup, resolve_keys


def build_date_dimension(
    spark: SparkSession, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per day in the inclusive date range, with keys starting at 1."""
    days = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    return days.select(
        (col("id") + 1).alias("date_key"),
        date_add(lit(first_day), col("id").cast("int")).alias("date"),
    ).withColumns(date_parts(col("date")))


def build_hour_dimension(spark: SparkSession) -> DataFrame:
    """Return the 24 hours and their day periods, with keys starting at 1."""
    return spark.range(0, 24, numPartitions=1).select(
        (col("id") + 1).alias("hour_key"),
        col("id").cast("int").alias("hour"),
        day_period(col("id")).alias("day_period"),
    )


def build_customer_rows(
    customers: DataFrame, customer_types: DataFrame, cities: DataFrame
) -> DataFrame:
    """Add the type and city names to each customer, using null for unmatched IDs."""
    lookups = {
        "customer_type_id": customer_types.select(
            "customer_type_id", col("type_name").alias("customer_type")
        ),
        "city_id": cities.select("city_id", col("city_name").alias("city")),
    }
    return resolve_keys(customers, lookups)


def build_courier_rows(couriers: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the operating city name to each courier, using a placeholder if it is missing."""
    couriers_with_city = join_lookup(
        couriers, cities.select("city_id", "city_name"), "city_id"
    )
    return couriers_with_city.withColumn(
        "operating_city", fill_unspecified(col("city_name"))
    )


def build_site_rows(
    sites: DataFrame, cities: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return the sites that match both a city and a department, with their IDs and names."""
    locations = join_lookup(cities, departments, "department_id", "inner")
    return join_lookup(sites, locations, "city_id", "inner").withColumnsRenamed(
        {
            "address": "site_address",
            "city_name": "site_city",
            "department_name": "site_department",
        }
    )


def get_valid_site_ids(
    sites: DataFrame, cities: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return the site IDs of :func:`build_site_rows`, via semi-joins whose size Spark can estimate."""
    valid_cities = join_lookup(
        cities, departments.select("department_id"), "department_id", "semi"
    )
    return join_lookup(sites, valid_cities.select("city_id"), "city_id", "semi").select(
        "site_id"
    )
