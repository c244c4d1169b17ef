"""Parquet tables with atomic commits.

Spark's overwrite mode clears a directory before writing, so a failed write loses the table. Each
stored table therefore has two slots, ``blue`` and ``green``. A replacement is written to the
inactive slot and then committed with a small journal record::

    <table>/blue/*.parquet          base data from the last replacement
    <table>/blue/_added/<version>/  deltas appended or upserted since
    <table>/blue/_journal/          one record per version; the highest across slots is current

A failure at any point leaves the previous version readable. Concurrent writers are not supported.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from waybill.operators.joins import hint_hash_join
from waybill.operators.shaping import conform_to_schema
from waybill.sources.files import Folder, Journal

_SLOTS = ("blue", "green")
# Compact this many deltas into one, to limit file listing for long-running streams.
MAX_ADDITIONS = 1_000

CommitMetadata = Mapping[str, Any]


class MissingTableError(LookupError):
    """Raised when a required table has no committed version."""


@dataclass(frozen=True)
class _TableVersion:
    """A table snapshot: the data of version ``base`` plus all deltas up to version ``number``."""

    number: int
    base: int
    slot: str
    schema: dict[str, Any]
    notes: dict[str, Any]
    base_bytes: int
    added_bytes: int = 0
    key: list[str] = field(default_factory=list)
    gathered: list[int] = field(default_factory=list)

    @property
    def loose(self) -> range:
        """Version numbers of the deltas written since the last compaction."""
        return range(max([self.base, *self.gathered]) + 1, self.number + 1)

    @property
    def additions(self) -> list[int]:
        return [*self.gathered, *self.loose]


class StoredTable:
    """A versioned table. Each write can commit ``notes`` metadata atomically with its data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = path.rstrip("/")
        self._journals = {
            slot: Journal(spark, f"{self.folder}/{slot}/_journal") for slot in _SLOTS
        }

    def exists(self, notes_filter: CommitMetadata | None = None) -> bool:
        """Return whether a committed version exists, optionally matching ``notes_filter``."""
        return self._latest(notes_filter) is not None

    def notes(self, notes_filter: CommitMetadata | None = None) -> dict[str, Any]:
        """Return the latest commit's metadata, such as the batches applied so far."""
        version = self._latest(notes_filter)
        return version.notes if version else {}

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._current().schema)

    def read(self, notes_filter: CommitMetadata | None = None) -> DataFrame:
        """Read the current version, or the replaced one if only it matches ``notes_filter``.

        The DataFrame stays valid until its slot is overwritten, two replacements later.
        """
        return self._rows(self._current(notes_filter))

    def folders(self) -> list[str]:
        """Return the plain Parquet directories of the current version, for external readers."""
        version = self._current()
        if version.key:
            raise ValueError(
                f"{self.folder} has upserts laid over it; compact it first"
            )
        slot_path = f"{self.folder}/{version.slot}"
        return [
            slot_path,
            *(f"{slot_path}/_added/{number}" for number in version.additions),
        ]

    def declare(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(conform_to_schema(self.spark.range(0).drop("id"), schema))

    def replace(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        audit: Callable[[DataFrame], CommitMetadata | None] | None = None,
        sparing: CommitMetadata | None = None,
    ) -> None:
        """Create the table, or replace its data and schema.

        ``audit`` receives the staged data before the commit and can reject it by raising. Its
        return value is merged into ``notes``.

        Retains the version whose notes match ``sparing``, or the current version by default.
        """
        previous = self._latest()
        number = previous.number + 1 if previous else 1
        retained = (previous and self._latest(sparing)) or previous
        slot = next(slot for slot in _SLOTS if not retained or slot != retained.slot)
        slot_path = f"{self.folder}/{slot}"
        df.write.mode("overwrite").parquet(slot_path)
        base_bytes = Folder(self.spark, slot_path).size()
        version = _TableVersion(
            number, number, slot, df.schema.jsonValue(), dict(notes or {}), base_bytes
        )
        if audit:
            version.notes.update(audit(self._rows(version)) or {})
        self._commit(version)

    def reload(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite an existing table with ``df``, conformed to the table schema."""
        self.replace(conform_to_schema(df, self.schema), notes)

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append ``df``, conformed to the table schema, without modifying existing rows."""
        previous = self._latest()
        if previous is None:
            self.replace(df, notes)
            return
        if previous.key:
            raise ValueError(f"{self.folder} is kept by key; upsert into it instead")
        self._commit(
            self._stage(
                self._tidied(previous), conform_to_schema(df, self.schema), notes
            )
        )

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        notes: CommitMetadata | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Upsert ``df`` on unique, non-null ``key_cols``, deleting rows that match ``delete_if``.

        Uses merge-on-read: only the changes are written, and readers apply them to the base data.
        The table is compacted once the deltas exceed the base in size, so the amortized write
        cost scales with the size of the changes rather than the size of the table.
        """
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        previous = self._latest()
        if previous is None:
            self.replace(df.filter(~is_deleted), notes)
            return
        key_changed = previous.additions and previous.key != list(key_cols)
        deltas_exceed_base = previous.added_bytes > previous.base_bytes
        if key_changed or deltas_exceed_base:
            self.compact()
            previous = self._current()
        previous = self._tidied(previous)
        changes_df = df.withColumns(
            {"_version": lit(previous.number + 1), "_deleted": is_deleted}
        )
        staged = self._stage(
            previous,
            conform_to_schema(changes_df, _build_change_schema(previous)),
            notes,
        )
        self._commit(replace(staged, key=list(key_cols)))

    def compact(self) -> None:
        """Rewrite the table as a single set of base files, preserving its rows and notes."""
        self.replace(self.read(), self.notes())

    def _tidied(self, version: _TableVersion) -> _TableVersion:
        """Compact pending deltas once they reach ``MAX_ADDITIONS``; return the resulting version.

        The compaction is a separate commit. It skips older files, so it rewrites each row once.
        """
        if len(version.loose) < MAX_ADDITIONS:
            return version
        schema = (
            _build_change_schema(version)
            if version.key
            else StructType.fromJson(version.schema)
        )
        delta_paths = (
            f"{self.folder}/{version.slot}/_added/{number}" for number in version.loose
        )
        staged = self._stage(
            version, self.spark.read.schema(schema).parquet(*delta_paths), version.notes
        )
        compacted = replace(
            staged,
            gathered=[*version.gathered, staged.number],
            added_bytes=version.added_bytes,
        )
        self._commit(compacted)
        return compacted

    def _latest(
        self, notes_filter: CommitMetadata | None = None
    ) -> _TableVersion | None:
        records = filter(
            None, (journal.latest() for journal in self._journals.values())
        )
        required_notes = (notes_filter or {}).items()
        versions = [
            _TableVersion(**record)
            for record in records
            if required_notes <= record["notes"].items()
        ]
        return max(versions, key=lambda version: version.number, default=None)

    def _current(self, notes_filter: CommitMetadata | None = None) -> _TableVersion:
        version = self._latest(notes_filter)
        if version is None:
            raise MissingTableError(f"There is no finished table in {self.folder}")
        return version

    def _commit(self, version: _TableVersion) -> None:
        self._journals[version.slot].append(asdict(version))

    def _stage(
        self, previous: _TableVersion, df: DataFrame, notes: CommitMetadata | None
    ) -> _TableVersion:
        """Write a delta and return the new, uncommitted table version."""
        number = previous.number + 1
        delta_path = f"{self.folder}/{previous.slot}/_added/{number}"
        df.write.mode("overwrite").parquet(delta_path)
        added_bytes = previous.added_bytes + Folder(self.spark, delta_path).size()
        return replace(
            previous, number=number, added_bytes=added_bytes, notes=dict(notes or {})
        )

    def _rows(self, version: _TableVersion) -> DataFrame:
        slot_path = f"{self.folder}/{version.slot}"
        delta_paths = [f"{slot_path}/_added/{n}" for n in version.additions]
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        if not version.key:
            return reader.parquet(slot_path, *delta_paths)

        base_df = reader.parquet(slot_path)
        changes_df = self.spark.read.schema(_build_change_schema(version)).parquet(
            *delta_paths
        )
        latest_first = Window.partitionBy(*version.key).orderBy(desc("_version"))
        upserts_df = (
            changes_df.withColumn("_age", row_number().over(latest_first))
            .filter((col("_age") == 1) & ~col("_deleted"))
            .select(*base_df.columns)
        )
        changed_keys = hint_hash_join(changes_df.select(*version.key))
        return upserts_df.unionByName(base_df.join(changed_keys, version.key, "anti"))


def _build_change_schema(version: _TableVersion) -> StructType:
    return (
        StructType.fromJson(version.schema)
        .add("_version", "long")
        .add("_deleted", "boolean")
    )


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a plain Parquet directory for external readers, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
