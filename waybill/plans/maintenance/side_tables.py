"""Auxiliary warehouse tables, loaded by append, truncate-and-reload, or full replacement."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import StructType

from waybill.operators.numbering import number_rows
from waybill.plans.lifecycle import service_milestones
from waybill.plans.warehouse.model import DEFAULT_OPTIONS
from waybill.runtime import new_work_dir
from waybill.sources.operational import Source, open_source
from waybill.sources.tables import StoredTable

OPEN_SERVICES_SCHEMA = (
    "service_id bigint, started_at timestamp_ntz, customer_id bigint, courier_id bigint, "
    "review_note string, load_date date"
)


def archive_log_load(archive: StoredTable, log: DataFrame, load_number: int) -> bool:
    """Append raw log rows to the archive, tagged with their load number.

    Returns False without writing if the load is already archived.
    """
    archived_loads = archive.notes().get("loads", [])
    if load_number in archived_loads:
        return False
    tagged_log = log.withColumn("load_number", lit(load_number))
    archive.append(tagged_log, {"loads": [*archived_loads, load_number]})
    return True


def reload_open_services(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_date: date = DEFAULT_OPTIONS.load_date,
) -> DataFrame:
    """Truncate and reload the review table of open services, and return its contents.

    The first run creates the table. Later runs conform their rows to its existing schema.
    """
    table = StoredTable(spark, target or new_work_dir(spark, "open-services"))
    table.declare(StructType.fromDDL(OPEN_SERVICES_SCHEMA))
    open_services = service_milestones(spark, source).filter(isnull("closed_at"))
    table.reload(open_services.withColumn("load_date", lit(load_date)))
    return table.read()


def recreate_incident_list(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_date: date = DEFAULT_OPTIONS.load_date,
) -> DataFrame:
    """Overwrite the data and schema of ``target`` with the incidents, with surrogate keys from 0."""
    incidents = open_source(spark, source)["incidents"]
    incident_details = incidents.select(
        "incident_id", "incident_type_id", "description"
    )
    keyed_incidents = number_rows(
        incident_details, ["incident_id"], "incident_key", start=0
    )
    table = StoredTable(spark, target or new_work_dir(spark, "incident-list"))
    table.replace(keyed_incidents.withColumn("load_date", lit(load_date)))
    return table.read()
