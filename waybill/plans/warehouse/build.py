"""Build each warehouse table from the source and its upstream warehouse tables."""

from collections.abc import Container, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from waybill.operators.joins import hint_hash_join
from waybill.operators.numbering import number_weighted_rows, number_rows
from waybill.operators.shaping import conform_to_schema
from waybill.plans.lifecycle import (
    aggregate_status_log,
    filter_lifecycle_events,
    get_reached_milestones,
)
from waybill.plans.warehouse import dimensions, facts
from waybill.plans.warehouse.model import (
    DAILY,
    DIMENSIONS,
    HOURLY,
    INCIDENTS,
    SNAPSHOT,
    TABLES,
    Link,
    LoadOptions,
)
from waybill.sources.operational import Tables, get_required_columns

# Tables in a stage depend only on earlier stages, so they can be loaded in parallel.
LOAD_STAGES = (DIMENSIONS, (SNAPSHOT, INCIDENTS), (HOURLY, DAILY))

# The operational tables that each warehouse table reads.
SOURCE_TABLES = {
    "dim_customer": ("customers", "customer_types", "cities"),
    "dim_courier": ("couriers", "cities"),
    "dim_site": ("sites", "cities", "departments"),
    "dim_incident": ("incidents",),
    "dim_status": ("statuses",),
    SNAPSHOT: ("services", "status_log"),
    HOURLY: ("services",),
    DAILY: ("services",),
    INCIDENTS: ("incidents", "services"),
}

# The optional source column that each fact uses as a join key with Link.SERVICE.
SERVICE_LINK_COLUMNS = {
    HOURLY: "services.site_id",
    DAILY: "services.site_id",
    INCIDENTS: "incidents.service_id",
}

# Surrogate keys are assigned from 1, ordered by these columns. The date and hour dimensions
# generate their own keys.
NATURAL_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_courier": ["courier_id"],
    "dim_site": ["site_id"],
    "dim_incident": ["incident_id"],
    "dim_status": ["status_id"],
    SNAPSHOT: ["service_id"],
    HOURLY: ["service_id"],
    DAILY: ["service_id"],
    INCIDENTS: ["incident_id", "service_id"],
}

# The column that identifies each table's rows in the source system.
NATURAL_IDS = {
    "dim_date": "date",
    "dim_hour": "hour",
    **{name: natural_key[0] for name, natural_key in NATURAL_KEYS.items()},
}


def resolve_dependencies(names: Iterable[str]) -> set[str]:
    """Return the given tables and all upstream tables they need for rows or keys."""
    required_tables = set(names)
    if required_tables & {HOURLY, DAILY}:
        required_tables.add(SNAPSHOT)
    return required_tables.union(
        *(TABLES[name].parents.values() for name in required_tables)
    )


def get_required_source_columns(name: str, link: Link) -> list[str]:
    """Return the source columns required to build a table, as ``table.column``."""
    columns = [
        column
        for table in SOURCE_TABLES.get(name, ())
        for column in get_required_columns(table)
    ]
    if link is Link.SERVICE and name in SERVICE_LINK_COLUMNS:
        columns.append(SERVICE_LINK_COLUMNS[name])
    return columns


class TableBuilder:
    """Builds the tables for one load, reading keys and the snapshot from ``warehouse``."""

    def __init__(
        self,
        spark: SparkSession,
        source: Tables,
        warehouse: Tables,
        options: LoadOptions,
    ):
        self._spark = spark
        self._source = source
        self._warehouse = warehouse
        self._options = options

    def build(self, name: str, loaded: Container[str] = ()) -> DataFrame:
        """Build a table with its declared schema. ``loaded`` lists tables this load has written."""
        if name == DAILY:
            # The hourly and daily facts have the same rows and keys, so they share the join and
            # key assignment.
            hourly_df = (
                self._warehouse[HOURLY] if HOURLY in loaded else self._keyed(HOURLY)
            )
            df = hourly_df.withColumnRenamed(
                TABLES[HOURLY].primary_key, TABLES[DAILY].primary_key
            )
        else:
            df = self._keyed(name) if name in NATURAL_KEYS else self._rows(name)
        output_df = df.withColumn("load_date", lit(self._options.load_date))
        return conform_to_schema(output_df, TABLES[name].schema)

    def _keyed(self, name: str) -> DataFrame:
        if name == INCIDENTS and self._options.link is Link.REFERENCE:
            return self._keyed_incident_copies()
        df = self._rows(name)
        natural_key = NATURAL_KEYS[name]
        required_cols = {*TABLES[name].schema.names, *natural_key}
        projected_df = df.select(
            *(column for column in df.columns if column in required_cols)
        )
        primary_key = TABLES[name].primary_key
        return number_rows(
            projected_df,
            natural_key,
            primary_key,
            keys=self._exact_keys(name),
            census=self._possible_keys(name),
        )

    def _keyed_incident_copies(self) -> DataFrame:
        df = facts.build_weighted_incident_rows(self._source, self._warehouse)
        value_cols = (
            column for column in df.columns if column in TABLES[INCIDENTS].schema.names
        )
        return number_weighted_rows(
            df.select("incident_id", "pairs", *value_cols),
            ["incident_id"],
            TABLES[INCIDENTS].primary_key,
            "pairs",
            keys=facts.count_incident_pairs(self._source),
            census=self._possible_keys(INCIDENTS),
        )

    def _possible_keys(self, name: str) -> DataFrame:
        """Return a source table containing a superset of the warehouse table's natural keys."""
        return self._source[SOURCE_TABLES[name][0]]

    def _exact_keys(self, name: str) -> DataFrame | None:
        """Return a table's natural keys without lookup joins, or None if those determine its rows."""
        if name == SNAPSHOT:
            logged_ids = (
                filter_lifecycle_events(self._source["status_log"])
                .select("service_id")
                .distinct()
            )
            return logged_ids.join(
                hint_hash_join(self._source["services"].select("service_id")),
                "service_id",
            )
        return (
            None
            if name in ("dim_site", HOURLY, INCIDENTS)
            else self._possible_keys(name)
        )

    def _demand_rows(self) -> DataFrame:
        return facts.build_demand_rows(
            self._source, self._warehouse, self._options.link
        )

    def _rows(self, name: str) -> DataFrame:
        source = self._source
        warehouse = self._warehouse
        options = self._options
        match name:
            case "dim_date":
                return dimensions.build_date_dimension(
                    self._spark, options.first_day, options.last_day
                )
            case "dim_hour":
                return dimensions.build_hour_dimension(self._spark)
            case "dim_customer":
                return dimensions.build_customer_rows(
                    source["customers"], source["customer_types"], source["cities"]
                )
            case "dim_courier":
                return dimensions.build_courier_rows(
                    source["couriers"], source["cities"]
                )
            case "dim_site":
                return dimensions.build_site_rows(
                    source["sites"], source["cities"], source["departments"]
                )
            case "dim_incident":
                return source["incidents"]
            case "dim_status":
                return source["statuses"]
            case "fact_service_snapshot":
                status_summary = aggregate_status_log(source["status_log"])
                return facts.build_snapshot_rows(
                    source["services"], status_summary, warehouse
                )
            case "fact_service_hourly":
                return self._demand_rows()
            case "fact_service_incident":
                return facts.build_incident_rows(source, warehouse, options.link)
        raise KeyError(name)


class LazyTableBuilder(TableBuilder):
    """Builds tables that are never persisted, using natural keys in place of surrogate keys.

    Joins between them return the same rows, and skipping key assignment avoids a sort per table.
    """

    def _keyed(self, name: str) -> DataFrame:
        natural_key = NATURAL_KEYS[name]
        key_expr = (
            col(*natural_key) if len(natural_key) == 1 else xxhash64(*natural_key)
        )
        return self._rows(name).withColumn(TABLES[name].primary_key, key_expr)

    def _demand_rows(self) -> DataFrame:
        services = self._source["services"]
        link = self._options.link
        start_times = get_reached_milestones(self._source["status_log"], "started_at")
        return facts.build_demand_rows_from_starts(
            services, start_times, self._warehouse, link
        )
