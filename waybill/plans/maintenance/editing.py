"""Upsert and delete rows in a stored warehouse table while preserving surrogate keys."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from waybill.operators.numbering import number_rows
from waybill.operators.shaping import conform_to_schema
from waybill.plans.warehouse.build import NATURAL_IDS
from waybill.plans.warehouse.model import TABLES
from waybill.plans.warehouse.store import WRITE_METRICS_KEY, StoredWarehouse
from waybill.runtime import materialize


class TableEditor:
    """Compute and commit a single change set for one table.

    Each row of a *change set* has the table's value columns, its natural key ``id``, its primary
    ``key`` (null for an insert) and the delete flag ``removed``.
    """

    def __init__(self, warehouse: StoredWarehouse, name: str):
        warehouse.require([name])
        self._warehouse = warehouse
        self._table = warehouse.table(name)
        self._notes = self._table.notes()
        if self._notes != warehouse.notes(name):
            raise RuntimeError(
                f"Finish the refresh of {warehouse.folder} before editing {name}"
            )
        self._notes.pop(WRITE_METRICS_KEY, None)
        self.name = name
        self.stored = warehouse[name]
        self.key = TABLES[name].primary_key
        self.id = NATURAL_IDS[name]
        self.values = StructType(
            [
                field
                for field in TABLES[name].schema
                if field.name not in (self.key, "load_date")
            ]
        )

    @property
    def loads(self) -> dict[str, str | None]:
        """The checksums of the loads applied since the table's last refresh, keyed by load name."""
        checksums = self._notes.get("checksums", {})
        return {name: checksums.get(name) for name in self._notes.get("loads", [])}

    def changes(
        self,
        desired_df: DataFrame,
        scope_df: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Compute a change set by null-safe comparison of ``desired_df`` with the stored rows.

        ``desired_df`` must have one row per ID. Stored rows whose ID is in ``scope_df`` but not in
        ``desired_df`` are marked for deletion. If the stored rows for all these IDs are already
        available, pass them as ``among`` to avoid scanning the table again.
        """
        values = struct(*self.values.names)
        after_df = conform_to_schema(desired_df, self.values).withColumn(
            "removed", lit(False)
        )
        if scope_df is not None:
            after_df = (
                scope_df.select(self.id)
                .join(after_df, self.id, "left")
                .fillna(True, "removed")
            )
        stored_df = self.stored if among is None else among
        before_df = stored_df.select(self.id, self.key, values.alias("before"))
        is_changed = when(col("removed"), isnotnull(self.key)).otherwise(
            ~values.eqNullSafe(col("before"))
        )
        return (
            after_df.join(before_df, self.id, "left").filter(is_changed).drop("before")
        )

    def commit(
        self,
        changes_df: DataFrame,
        load_date: date,
        load_record: Mapping[str, str] | None = None,
    ) -> bool:
        """Atomically commit the changes along with the load name and checksum in ``load_record``.

        New rows get the next surrogate keys in ID order. Returns ``False`` without writing if there
        are no changes and no load to record.
        """
        changes_df = materialize(changes_df)
        if load_record is None and changes_df.isEmpty():
            return False
        is_new = isnull(self.key)
        upsert_df = changes_df.filter(~is_new)
        inserts_df = changes_df.filter(is_new).drop(self.key)
        if not inserts_df.isEmpty():
            first_key = self._last_key() + 1
            upsert_df = upsert_df.unionByName(
                number_rows(inserts_df, [self.id], self.key, first_key)
            )
        upsert_df = upsert_df.withColumn("load_date", lit(load_date))
        loads = {**self.loads, **(load_record or {})}
        metadata = {**self._notes, "loads": list(loads), "checksums": loads}
        self._table.upsert(upsert_df, [self.key], metadata, delete_if=col("removed"))
        self._warehouse.reopen(self.name)
        return True

    def _last_key(self) -> int:
        if last_keys := self._warehouse.last_keys([self.name]):
            return last_keys[self.name]
        return self.stored.agg(F.max(self.key)).first()[0] or 0
