"""Sync the courier, site and date dimensions, and repair facts for late-arriving dimension rows.

No change log or checkpoint is kept. Each step compares the stored state with the desired state, so
loads are idempotent and a rerun completes an interrupted load. To preserve referential integrity
throughout, new dimension rows are inserted before any fact references them, and obsolete rows are
deleted only once no fact references them.
"""

from collections import ChainMap
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, isnull, lit, struct

from waybill.operators.joins import flag_membership, hint_hash_join, join_lookup
from waybill.operators.shaping import union_all
from waybill.plans.lifecycle import MILESTONE_DEFINITIONS
from waybill.plans.maintenance.editing import TableEditor
from waybill.plans.warehouse import dimensions, facts
from waybill.plans.warehouse.build import get_required_source_columns
from waybill.plans.warehouse.model import DAILY, HOURLY, INCIDENTS, SNAPSHOT, TABLES
from waybill.plans.warehouse.store import StoredWarehouse
from waybill.runtime import materialize, run_concurrently
from waybill.sources.operational import Source, Tables, open_source, require_columns

LOG_AGGREGATE_COLUMNS = ("service_id", *MILESTONE_DEFINITIONS, "incident_count")

# A function that takes a table's editor and returns the changes to commit.
EditStep = Callable[[TableEditor], DataFrame]


def sync_dimensions(
    warehouse: StoredWarehouse, source: Source, load_date: date
) -> bool:
    """Sync the courier and site dimensions with ``source``; return whether anything changed.

    Facts are updated too: null foreign keys are resolved again, and services are inserted into or
    deleted from the hourly and daily facts. The status log is not read. Existing rows keep their
    surrogate keys, new rows get the next keys in ID order, and only new and changed rows are
    stamped with ``load_date``.
    """
    tables = _open_validated_source(warehouse, source)
    return DimensionSync(
        warehouse, tables, build_courier_and_site_rows(tables), load_date
    ).run()


def widen_calendar(
    warehouse: StoredWarehouse,
    source: Source,
    load_date: date,
    first_day: date | None = None,
    last_day: date | None = None,
) -> bool:
    """Extend the date dimension to the given range, and backfill facts for the added dates.

    New dates get the next surrogate keys, so ``date_key`` may no longer be in date order. Later
    refreshes keep the extended range. Otherwise this behaves like :func:`sync_dimensions`.
    """
    tables = _open_validated_source(warehouse, source)
    options = warehouse.options
    first_day = first_day or options.first_day
    last_day = last_day or options.last_day
    if first_day > options.first_day or last_day < options.last_day:
        date_range = f"{options.first_day} to {options.last_day}"
        raise ValueError(
            f"The calendar runs from {date_range}; only a refresh can narrow it"
        )
    warehouse.record_options(replace(options, first_day=first_day, last_day=last_day))
    dates_df = dimensions.build_date_dimension(warehouse.spark, first_day, last_day)
    return DimensionSync(warehouse, tables, {"dim_date": dates_df}, load_date).run()


def build_courier_and_site_rows(source: Tables) -> dict[str, DataFrame]:
    """Build the desired rows of the courier and site dimensions from the source."""
    return {
        "dim_courier": dimensions.build_courier_rows(
            source["couriers"], source["cities"]
        ),
        "dim_site": dimensions.build_site_rows(
            source["sites"], source["cities"], source["departments"]
        ),
    }


def _open_validated_source(warehouse: StoredWarehouse, source: Source) -> Tables:
    """Validate that the warehouse and source are ready for a load, and return the source tables."""
    warehouse.require_settled(TABLES)
    tables = open_source(warehouse.spark, source)
    require_columns(tables, get_required_source_columns(DAILY, warehouse.options.link))
    return tables


@dataclass
class DimensionSync:
    """Sync dimensions to the rows in ``wanted`` and update the facts' foreign keys."""

    warehouse: StoredWarehouse
    source: Tables
    wanted: Tables
    load_date: date

    def run(self) -> bool:
        """Run all stages in order and return whether any table changed."""
        stages = [
            dict.fromkeys(self.wanted, self.arrivals),
            {SNAPSHOT: self.snapshot, INCIDENTS: self.incident_days},
            dict.fromkeys((HOURLY, DAILY), self.demand),
            dict.fromkeys(self.wanted, self.departures),
        ]
        return any([self.take(stage) for stage in stages])

    def take(
        self,
        steps: Mapping[str, EditStep],
        load_record: Mapping[str, str] | None = None,
    ) -> bool:
        """Update independent tables concurrently, skipping those that already have ``load_record``."""

        def update_table(name: str) -> bool:
            editor = TableEditor(self.warehouse, name)
            if load_record and load_record.keys() <= editor.loads.keys():
                return False
            return editor.commit(steps[name](editor), self.load_date, load_record)

        return any(run_concurrently(self.warehouse.spark, update_table, steps))

    def arrivals(self, editor: TableEditor) -> DataFrame:
        """Return upserts for new and changed dimension rows."""
        return editor.changes(self.wanted[editor.name])

    def departures(self, editor: TableEditor) -> DataFrame:
        """Return deletes for stored dimension rows that are missing from ``wanted``."""
        ids_df = self.wanted[editor.name].select(editor.id)
        return editor.stored.join(ids_df, editor.id, "anti").withColumn(
            "removed", lit(True)
        )

    def snapshot(self, editor: TableEditor) -> DataFrame:
        """Return updates for snapshot rows whose foreign keys must be resolved again."""
        stale_df = materialize(self.unsettled(editor))
        return self.snapshot_of(
            editor, stale_df.select(*LOG_AGGREGATE_COLUMNS), stale_df
        )

    def unsettled(self, editor: TableEditor) -> DataFrame:
        """Return stored snapshot rows with a foreign key that is null or pending deletion."""
        missing_date_key = isnull("date_key") & isnotnull("started_at")
        is_unresolved = (
            missing_date_key | isnull("customer_key") | isnull("courier_key")
        )
        stored_df = editor.stored
        stale_dfs = [
            stored_df.filter(is_unresolved),
            *self._losing_keys(stored_df.filter(~is_unresolved)),
        ]
        return union_all(df.select(*stored_df.columns) for df in stale_dfs)

    def snapshot_of(
        self,
        editor: TableEditor,
        log_agg_df: DataFrame,
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return snapshot changes from the milestones in ``log_agg_df`` and current dimension keys."""
        desired_df = facts.build_snapshot_rows(
            self.headers(log_agg_df), log_agg_df, self._staying
        )
        return editor.changes(desired_df, among=existing_df)

    def headers(self, services_df: DataFrame) -> DataFrame:
        ids_df = hint_hash_join(services_df.select("service_id"))
        return materialize(self.source["services"].join(ids_df, "service_id", "semi"))

    def incident_days(self, editor: TableEditor) -> DataFrame:
        """Return updates that fill in ``date_key`` for incidents now covered by the date dimension."""
        date_keys_df = facts.get_key_mapping(self.warehouse, "date").withColumnRenamed(
            "date", "incident_date"
        )
        unresolved_df = editor.stored.filter(isnull("date_key")).drop("date_key")
        resolved_df = unresolved_df.join(broadcast(date_keys_df), "incident_date")
        return resolved_df.withColumns(
            {editor.id: lit(None).cast("long"), "removed": lit(False)}
        )

    def demand(self, editor: TableEditor) -> DataFrame:
        """Return changes for services that are missing, differ from the snapshot or use an obsolete site."""
        snapshot_df = self.warehouse[SNAPSHOT].select(
            "service_id", *TABLES[SNAPSHOT].parents
        )
        shared_columns = [
            column for column in snapshot_df.columns if column in editor.stored.columns
        ]
        stored_df = editor.stored.select("service_id", struct("*").alias("stored"))
        joined_df = snapshot_df.join(hint_hash_join(stored_df), "service_id", "left")
        is_up_to_date = expr(
            " AND ".join(f"{column} = stored.{column}" for column in shared_columns)
        )
        if obsolete_ref_dfs := self._losing_keys(editor.stored):
            ids_df = union_all(df.select("service_id") for df in obsolete_ref_dfs)
            joined_df = flag_membership(
                joined_df, ids_df, "service_id", losing=lit(True)
            )
            is_up_to_date &= ~col("losing")
        stale_df = materialize(joined_df.filter(~is_up_to_date.eqNullSafe(True)))
        scope_df = stale_df.select(*snapshot_df.columns)
        existing_df = stale_df.filter(isnotnull("stored")).select("stored.*")
        tables = ChainMap({SNAPSHOT: scope_df}, self._staying)
        link = self.warehouse.options.link
        return editor.changes(
            facts.build_demand_rows(self.source, tables, link), scope_df, existing_df
        )

    @cached_property
    def _departing(self) -> dict[str, DataFrame]:
        """The surrogate keys pending deletion, for each dimension that has any."""
        editors = (TableEditor(self.warehouse, name) for name in self.wanted)
        obsolete_keys = {
            editor.name: self.departures(editor).select(editor.key)
            for editor in editors
        }
        return {
            name: materialize(keys_df)
            for name, keys_df in obsolete_keys.items()
            if not keys_df.isEmpty()
        }

    @property
    def _staying(self) -> Tables:
        """The warehouse tables, excluding dimension rows pending deletion."""
        filtered_dimensions = {
            name: self.warehouse[name].join(keys_df, keys_df.columns, "anti")
            for name, keys_df in self._departing.items()
        }
        return ChainMap(filtered_dimensions, self.warehouse)

    def _losing_keys(self, fact_df: DataFrame) -> list[DataFrame]:
        """Return the fact rows that reference keys pending deletion, one DataFrame per dimension."""
        obsolete_key_dfs = (
            keys_df
            for keys_df in self._departing.values()
            if keys_df.columns[0] in fact_df.columns
        )
        return [
            join_lookup(fact_df, keys_df, keys_df.columns, "semi")
            for keys_df in obsolete_key_dfs
        ]
