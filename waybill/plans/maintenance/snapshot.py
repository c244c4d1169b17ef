"""Incremental merge of log batches into stored milestones, without re-aggregating the full log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from waybill.plans.lifecycle import (
    MEASURES,
    merge_log_aggregates,
    aggregate_status_log,
    with_durations,
)
from waybill.runtime import materialize
from waybill.sources.tables import StoredTable


def get_applied_batches(table: StoredTable) -> list[int]:
    """Return the ids of the batches applied to the table, in merge order."""
    return table.notes().get("batches", [])


def merge_log_batch(
    table: StoredTable, log: DataFrame, services: DataFrame, batch_id: int
) -> bool:
    """Merge one batch of log rows, or return False without writing if it was already applied.

    The batch is aggregated separately and merged with the stored rows of the affected services, so
    late-arriving rows can still update a milestone. The batch id is committed atomically with the
    rows: a batch retried after a failure is applied or skipped in full, never double-counting incidents.
    """
    applied_batches = get_applied_batches(table)
    if batch_id in applied_batches:
        return False

    updates = aggregate_status_log(log).join(services, "service_id", "semi")
    updates = updates.withColumn("last_batch", lit(batch_id))
    if table.exists():
        incoming = materialize(updates)
        existing = (
            table.read().join(incoming, "service_id", "semi").select(*incoming.columns)
        )
        updates = merge_log_aggregates(
            incoming.unionByName(existing), F.max("last_batch").alias("last_batch")
        )

    rows = with_durations(updates).select("service_id", *MEASURES, "last_batch")
    table.upsert(rows, ["service_id"], notes={"batches": [*applied_batches, batch_id]})
    return True
