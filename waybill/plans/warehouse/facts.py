"""Build the four fact tables. The loader adds their primary keys and the load date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, hour, lit, to_date

from waybill.operators.joins import HotKeys, hint_hash_join, join_lookup, resolve_keys
from waybill.plans.lifecycle import with_durations
from waybill.plans.warehouse.model import SNAPSHOT, Link
from waybill.sources.operational import Tables

# The dimension in which each natural key is looked up.
_DIMENSION_BY_NATURAL_KEY = {
    "date": "date",
    "hour": "hour",
    "customer_id": "customer",
    "courier_id": "courier",
    "site_id": "site",
    "incident_id": "incident",
}
# The date and hour dimensions do not grow with the data, so they are always broadcast.
_GENERATED_DIMENSIONS = ("date", "hour")


def get_key_mapping(warehouse: Tables, natural_key: str) -> DataFrame:
    """Return a dimension's two-column mapping from natural key to surrogate key."""
    dimension = _DIMENSION_BY_NATURAL_KEY[natural_key]
    return warehouse[f"dim_{dimension}"].select(natural_key, f"{dimension}_key")


def with_dimension_keys(
    df: DataFrame, warehouse: Tables, *natural_keys: str
) -> DataFrame:
    """Add the surrogate key for each natural key, or null if the dimension has no match."""
    source_keys = [key for key in natural_keys if key not in _GENERATED_DIMENSIONS]
    df = resolve_keys(
        df, {key: get_key_mapping(warehouse, key) for key in source_keys}, by_hash=True
    )
    for key in (key for key in natural_keys if key in _GENERATED_DIMENSIONS):
        df = df.join(broadcast(get_key_mapping(warehouse, key)), key, "left")
    return df


def with_calendar(fact_df: DataFrame, warehouse: Tables) -> DataFrame:
    """Add the date and its parts to a fact table, dropping rows with no matching ``date_key``."""
    return fact_df.join(broadcast(warehouse["dim_date"].drop("load_date")), "date_key")


def with_start_date_and_hour(services: DataFrame) -> DataFrame:
    """Derive the ``date`` and ``hour`` join keys from each service's start time."""
    return services.withColumns(
        {"date": to_date("started_at"), "hour": hour("started_at")}
    )


def build_snapshot_rows(
    services: DataFrame, status_summary: DataFrame, warehouse: Tables
) -> DataFrame:
    """Build the accumulating snapshot for the known services in ``status_summary``.

    Each row holds a service's dimension keys, milestones and durations. Customer and courier keys
    are resolved on the service headers, while the rows are still narrow.
    """
    headers = with_dimension_keys(services, warehouse, "customer_id", "courier_id")
    lifecycles = with_durations(
        hint_hash_join(headers, like=services).join(status_summary, "service_id")
    )
    return with_dimension_keys(
        with_start_date_and_hour(lifecycles), warehouse, "date", "hour"
    )


def with_linked_site(services: DataFrame, link: Link) -> DataFrame:
    """Return the service headers with ``site_id`` set according to the link strategy."""
    return (
        services
        if link is Link.SERVICE
        else services.withColumn("site_id", col("customer_id"))
    )


def build_demand_rows_from_starts(
    services: DataFrame, start_times: DataFrame, warehouse: Tables, link: Link
) -> DataFrame:
    """Build the rows of :func:`build_demand_rows` from ``started_at``, without a snapshot.

    All dimensions that grow with the data are looked up on the service headers, so ``start_times``
    is computed and joined only once.
    """
    dimensions = ("customer", "courier", "site")
    services_with_site = with_linked_site(services, link)
    headers = with_dimension_keys(
        services_with_site, warehouse, *(f"{dimension}_id" for dimension in dimensions)
    )
    started_df = with_start_date_and_hour(
        _filter_resolved_keys(headers, *dimensions).join(start_times, "service_id")
    )
    demand_df = with_dimension_keys(started_df, warehouse, "date", "hour")
    return _filter_resolved_keys(demand_df, "date", "hour").withColumn(
        "service_count", lit(1)
    )


def _filter_resolved_keys(df: DataFrame, *dimensions: str) -> DataFrame:
    return df.filter(
        " AND ".join(f"{dimension}_key IS NOT NULL" for dimension in dimensions)
    )


def build_demand_rows(source: Tables, warehouse: Tables, link: Link) -> DataFrame:
    """Return snapshot rows with all dimension keys resolved and a matching site, adding ``site_key``.

    The hourly and daily facts are both projections of these rows. Their grain is one row per
    service, so ``service_count`` is 1 and no aggregation is needed.
    """
    resolved_df = _filter_resolved_keys(
        warehouse[SNAPSHOT], "date", "hour", "customer", "courier"
    )
    site_keys = get_key_mapping(warehouse, "site_id")

    if link is Link.SERVICE:
        headers = source["services"].select("service_id", "site_id")
        demand_df = resolved_df.join(
            join_lookup(headers, site_keys, "site_id", "inner"), "service_id"
        )
    else:
        customer_keys = get_key_mapping(warehouse, "customer_id").withColumnRenamed(
            "customer_id", "site_id"
        )
        customer_site_keys = customer_keys.join(site_keys, "site_id")
        demand_df = join_lookup(
            resolved_df, customer_site_keys, "customer_key", "inner", by_hash=True
        )
    return demand_df.withColumn("service_count", lit(1))


def join_incidents_to_services(
    source: Tables, incidents: DataFrame, services: DataFrame, link: Link
) -> DataFrame:
    """Join incidents to services on ``service_id`` or ``incident_id = customer_id``, per ``link``.

    Both sides derive from ``source``, whose raw tables are used to detect hot keys.
    """
    if link is Link.SERVICE:
        hot_keys = HotKeys(source["incidents"], "service_id")
        return join_lookup(incidents, services, "service_id", "inner", hot_keys)
    incidents_by_customer = incidents.drop("service_id").withColumn(
        "customer_id", col("incident_id")
    )
    hot_keys = HotKeys(source["services"], "customer_id")
    return join_lookup(
        services, incidents_by_customer, "customer_id", "inner", hot_keys
    )


def build_incident_rows(source: Tables, warehouse: Tables, link: Link) -> DataFrame:
    """Return one row per incident-service pair matched by the link strategy.

    Keys are resolved on each side first to avoid further joins after the descriptions fan out.
    """
    services = source["services"].select("service_id", "customer_id")
    incidents = source["incidents"].withColumn("date", to_date("occurred_at"))
    return join_incidents_to_services(
        source,
        with_dimension_keys(incidents, warehouse, "date", "incident_id"),
        with_dimension_keys(services, warehouse, "customer_id"),
        link,
    ).withColumnRenamed("date", "incident_date")


def count_incident_pairs(source: Tables) -> DataFrame:
    """Return incidents that match services under ``REFERENCE``, with the match count as ``pairs``."""
    service_counts = (
        source["services"].groupBy("customer_id").agg(count("*").alias("pairs"))
    )
    incidents_by_customer = source["incidents"].withColumn(
        "customer_id", col("incident_id")
    )
    return incidents_by_customer.join(service_counts, "customer_id")


def build_weighted_incident_rows(source: Tables, warehouse: Tables) -> DataFrame:
    """Return one row per matched incident under ``REFERENCE``, weighted by ``pairs``.

    An incident's services all share one customer, so :func:`build_incident_rows` would produce
    duplicate fact rows for it.
    """
    weighted_df = count_incident_pairs(source).withColumn(
        "date", to_date("occurred_at")
    )
    # The join keys are unique here, so hot key detection is unnecessary.
    for natural_key in ("customer_id", "incident_id"):
        weighted_df = weighted_df.join(
            hint_hash_join(get_key_mapping(warehouse, natural_key)), natural_key, "left"
        )
    return with_dimension_keys(weighted_df, warehouse, "date").withColumnRenamed(
        "date", "incident_date"
    )
