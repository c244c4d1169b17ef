"""Apply incremental loads to the whole warehouse without a full refresh.

Dimensions are updated before the facts that reference them, preserving referential integrity
throughout. Each table commits its new rows and the load record atomically. A rerun of an
interrupted load skips the tables that have recorded it and derives the remaining changes from them.
"""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, to_json, xxhash64

from waybill.operators.joins import join_lookup
from waybill.operators.shaping import repeat_rows, union_all
from waybill.plans.lifecycle import merge_log_aggregates, aggregate_status_log
from waybill.plans.maintenance.customers import build_customer_updates
from waybill.plans.maintenance.dimensions import (
    LOG_AGGREGATE_COLUMNS,
    DimensionSync,
    build_courier_and_site_rows,
)
from waybill.plans.maintenance.editing import TableEditor
from waybill.plans.warehouse import facts
from waybill.plans.warehouse.model import (
    DAILY,
    HOURLY,
    INCIDENTS,
    SNAPSHOT,
    TABLES,
    Link,
)
from waybill.plans.warehouse.store import StoredWarehouse
from waybill.runtime import materialize
from waybill.sources.operational import Source, Tables, open_source

INCREMENT_TABLES = ("status_log", "incidents", "customer_edits")


class LoadConflictError(ValueError):
    """Raised when applying a load would lose or double-count rows."""


def apply_increment(
    warehouse: StoredWarehouse,
    source: Source,
    increment: Source,
    load_date: date,
    name: str | None = None,
) -> bool:
    """Apply the new rows in ``increment`` and return whether the warehouse changed.

    ``increment`` contains the ``INCREMENT_TABLES``. ``source`` is the current state of the
    operational system. Its couriers and sites are also synced, but its status log is never read.

    Loads are deduplicated by a checksum of their rows, so a redelivered load is applied only once,
    regardless of its date. Each load is recorded under ``name``, which defaults to its date, with a
    numeric suffix if that date has several loads. Reusing a name for different rows, or starting a
    load while another is unfinished, raises :class:`LoadConflictError`.

    The result matches a full refresh except for surrogate keys and load dates. Existing rows keep
    their keys, new rows get the next keys, and only new and changed rows are stamped with
    ``load_date``.
    """
    warehouse.require_settled(TABLES)
    tables, increment_tables = (
        open_source(warehouse.spark, src) for src in (source, increment)
    )
    load_record = _resolve_load_identity(
        warehouse, _compute_checksum(increment_tables), name, load_date
    )
    load = _IncrementalLoad(
        warehouse,
        tables,
        build_courier_and_site_rows(tables),
        load_date,
        increment_tables,
    )
    if load_record.keys() <= set(get_applied_loads(warehouse)):
        return load.run()
    return any(
        [
            load.take(
                {"dim_customer": load.customers, "dim_incident": load.incidents},
                load_record,
            ),
            load.take(dict.fromkeys(load.wanted, load.arrivals)),
            load.take({SNAPSHOT: load.log_rows}, load_record)
            or load.take({SNAPSHOT: load.snapshot}),
            load.take(dict.fromkeys((HOURLY, DAILY), load.demand)),
            load.take(dict.fromkeys(load.wanted, load.departures)),
            load.take({INCIDENTS: load.incident_pairs}, load_record),
        ]
    )


def get_applied_loads(warehouse: StoredWarehouse) -> list[str]:
    """Return the names of the loads completed since the last refresh, in order."""
    return warehouse.notes(INCIDENTS).get("loads", [])


def _compute_checksum(increment: Tables) -> str:
    """Compute a checksum of all rows that is independent of row order and file layout."""
    hashes_df = union_all(
        increment[name]
        .select(xxhash64(to_json(struct(*sorted(increment[name].columns)))))
        .toDF("hash")
        for name in INCREMENT_TABLES
    )
    row_count, hash_sum = hashes_df.selectExpr(
        "count(*)", "sum(CAST(hash AS decimal(38)))"
    ).first()
    return f"{row_count}:{int(hash_sum or 0) % 2**64:016x}"


def _resolve_load_identity(
    warehouse: StoredWarehouse, checksum: str, name: str | None, load_date: date
) -> Mapping[str, str]:
    """Return the load's ``{name: checksum}`` record, reusing its name if already recorded."""
    started_loads = {}
    for table_name in ("dim_customer", "dim_incident", SNAPSHOT):
        started_loads |= TableEditor(warehouse, table_name).loads
    # A load recorded without a checksum is matched by name only.
    if started_loads.get(base_name := name or str(load_date), checksum) is None:
        started_loads[base_name] = checksum
    if started_loads.get(name, checksum) != checksum:
        raise LoadConflictError(
            f"A load named {name} had other rows; give this one its own name"
        )
    if matches := [
        load_name
        for load_name, load_checksum in started_loads.items()
        if load_checksum == checksum
    ]:
        return {matches[0]: checksum}

    same_refresh = len(set(warehouse.run.tables.values())) == 1
    if same_refresh and (
        unfinished_loads := started_loads.keys() - get_applied_loads(warehouse)
    ):
        raise LoadConflictError(
            f"Run the unfinished load {min(unfinished_loads)} again, or refresh"
        )
    candidates = (
        base_name if suffix == 1 else f"{base_name}.{suffix}" for suffix in count(1)
    )
    return {
        next(
            candidate for candidate in candidates if candidate not in started_loads
        ): checksum
    }


@dataclass
class _IncrementalLoad(DimensionSync):
    """Compute each table's changes from the ``new`` rows, assuming upstream tables are loaded."""

    new: Tables

    def customers(self, editor: TableEditor) -> DataFrame:
        return editor.changes(
            build_customer_updates(self.new["customer_edits"], self.source)
        )

    def incidents(self, editor: TableEditor) -> DataFrame:
        return editor.changes(self.new["incidents"])

    def log_rows(self, editor: TableEditor) -> DataFrame:
        """Merge the new and stored log aggregates, and resolve null or obsolete foreign keys again."""
        new_agg_df = self._fold
        stored_agg_df = editor.stored.join(new_agg_df, "service_id", "semi").select(
            *LOG_AGGREGATE_COLUMNS
        )
        stale_df = (
            self.unsettled(editor)
            .select(*LOG_AGGREGATE_COLUMNS)
            .join(new_agg_df, "service_id", "anti")
        )
        merged_df = materialize(
            merge_log_aggregates(union_all([new_agg_df, stored_agg_df, stale_df]))
        )
        return self.snapshot_of(editor, merged_df)

    def incident_pairs(self, editor: TableEditor) -> DataFrame:
        """Return fact updates and inserts per incident. All rows of an incident share the same values."""
        source = ChainMap({"incidents": self._concerned_incidents(editor)}, self.source)
        fact_df = facts.build_incident_rows(
            source, self.warehouse, self.warehouse.options.link
        )
        desired_df = materialize(
            fact_df.groupBy("incident_id", *editor.values.names).count()
        )

        values = struct(*editor.values.names)
        before_df = editor.stored.select(
            "incident_key", editor.key, values.alias("before")
        )
        updates_df = join_lookup(before_df, desired_df, "incident_key", "inner").filter(
            ~values.eqNullSafe(col("before"))
        )

        stored_counts_df = editor.stored.groupBy("incident_key").agg(
            F.count("*").alias("present")
        )
        missing_counts_df = desired_df.join(
            stored_counts_df, "incident_key", "left"
        ).withColumn("count", col("count") - coalesce("present", lit(0)))
        inserts_df = repeat_rows(
            missing_counts_df.withColumn(editor.key, lit(None)),
            "count",
            "copy",
            editor.id,
        )
        columns = [
            editor.key,
            "incident_id",
            *editor.values.names,
            lit(False).alias("removed"),
        ]
        return union_all(df.select(*columns) for df in (updates_df, inserts_df))

    @cached_property
    def _fold(self) -> DataFrame:
        return materialize(aggregate_status_log(self.new["status_log"]))

    def _concerned_incidents(self, editor: TableEditor) -> DataFrame:
        """Return incidents that are new, lack a customer key or link to services with new log rows."""
        incidents_df = self.source["incidents"]
        new_df = self.new["incidents"]
        unresolved_df = (
            editor.stored.filter(isnull("customer_key"))
            .select("incident_key")
            .distinct()
        )
        id_dfs = [
            self.warehouse["dim_incident"].join(unresolved_df, "incident_key", "semi")
        ]
        if self.warehouse.options.link is Link.SERVICE:
            id_dfs.append(
                join_lookup(
                    incidents_df, self._fold.select("service_id"), "service_id", "semi"
                )
            )
        else:
            id_dfs.append(
                self.headers(self._fold).withColumnRenamed("customer_id", "incident_id")
            )
        affected_ids_df = union_all(df.select("incident_id") for df in id_dfs)
        affected_df = incidents_df.join(
            affected_ids_df.distinct(), "incident_id", "semi"
        )
        existing_df = affected_df.join(new_df, "incident_id", "anti")
        return materialize(new_df.unionByName(existing_df, allowMissingColumns=True))
