"""Access to warehouse tables, either stored or derived lazily from the source."""

from collections import ChainMap
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from waybill.plans.lifecycle import service_lifecycles
from waybill.plans.warehouse import facts
from waybill.plans.warehouse.build import LazyTableBuilder, get_required_source_columns
from waybill.plans.warehouse.dimensions import get_valid_site_ids
from waybill.plans.warehouse.model import (
    DAILY,
    DEFAULT_OPTIONS,
    DIMENSIONS,
    INCIDENTS,
    SNAPSHOT,
    TABLES,
    Link,
    LoadOptions,
)
from waybill.sources.files import Journal
from waybill.sources.operational import (
    DATABASE_SCHEME,
    Source,
    Tables,
    open_source,
    require_columns,
)
from waybill.sources.tables import MissingTableError, StoredTable

# Commit metadata key for metrics collected during a write. Modifying the table drops the entry.
WRITE_METRICS_KEY = "tally"


@dataclass(frozen=True)
class Run:
    """A single refresh attempt, with the state needed to resume it.

    ``tables`` maps each table in the resulting warehouse to the ID of the refresh that writes it.
    Reused tables keep the ID of an earlier refresh.
    """

    refresh: str
    number: int
    tables: dict[str, str]
    source: str | None
    options: LoadOptions
    audited: bool

    def to_record(self) -> dict[str, Any]:
        return {**vars(self), "options": self.options.to_record()}

    @classmethod
    def latest_in(cls, journal: Journal) -> "Run | None":
        record = journal.latest()
        if record is None:
            return None
        return cls(**{**record, "options": LoadOptions.from_record(record["options"])})


class Warehouse(Tables):
    """A mapping of the eleven warehouse tables, keyed by name."""

    options: LoadOptions

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def lifecycles(self) -> DataFrame:
        """Return the snapshot fact for callers that need only its measures and ``courier_key``.

        That key is only meaningful after an inner join to ``dim_courier``.
        """
        return self[SNAPSHOT]

    def description_counts(self) -> DataFrame:
        """Count the ``occurrences`` of each ``description`` in the incident fact."""
        return (
            self[INCIDENTS].groupBy("description").agg(count("*").alias("occurrences"))
        )

    def demand_census(self) -> DataFrame:
        """Return a cheap proxy for the customer and site key distribution of the demand facts."""
        return self[DAILY]

    def names_of(self, entity: str) -> DataFrame:
        """Return a ``customer`` or ``site`` lookup (key, ID and name) to join to a fact table."""
        return self[f"dim_{entity}"].select(
            f"{entity}_key", f"{entity}_id", f"{entity}_name"
        )

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)


class StoredWarehouse(Warehouse):
    """Tables stored in a directory, pinned to the latest completed refresh at the time of opening.

    Every refresh regenerates surrogate keys, so old facts must never be joined to new dimensions.
    Readers therefore stay on the completed refresh while another is running or interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = path.rstrip("/")
        self.started = Journal(spark, f"{self.folder}/_started")
        self.completed = Journal(spark, f"{self.folder}/_completed")
        self._storage: dict[str, StoredTable] = {}
        self.follow(Run.latest_in(self.completed))

    def follow(self, run: Run | None) -> None:
        """Pin reads to the table versions of ``run``. A loader pins its own in-progress run."""
        self.run = run
        self._opened: dict[str, DataFrame] = {}

    @property
    def options(self) -> LoadOptions:
        if self.run is None:
            raise self._lacking(TABLES)
        return self.run.options

    def next_options(self, **overrides: Any) -> LoadOptions:
        """Return the next load's options: stored link strategy and calendar, plus ``overrides``."""
        base_options = self.run.options if self.run else DEFAULT_OPTIONS
        provided = {
            name: value for name, value in overrides.items() if value is not None
        }
        return replace(
            base_options, **{"load_date": DEFAULT_OPTIONS.load_date, **provided}
        )

    def record_options(self, options: LoadOptions) -> None:
        """Save ``options`` on the completed refresh, making them the default for later ones."""
        if options != self.options:
            self.follow(replace(self.run, options=options))
            for journal in (self.started, self.completed):
                journal.append(self.run.to_record())

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self.require([name])
            self.reopen(name)
        return self._opened[name]

    def reopen(self, name: str) -> None:
        """Re-read a table to pick up all changes committed so far."""
        self._opened[name] = self.table(name).read(self.stamp(name))

    def table(self, name: str) -> StoredTable:
        """Return the versioned storage handle for a table."""
        if name not in self._storage:
            self._storage[name] = StoredTable(
                self.spark, f"{self.folder}/{TABLES[name].name}"
            )
        return self._storage[name]

    def stamp(self, name: str) -> dict[str, str]:
        """Return the commit metadata that identifies the pinned version of a table."""
        return {"refresh": self.run.tables.get(name, "") if self.run else ""}

    def notes(self, name: str) -> dict[str, Any]:
        """Return the full commit metadata for the pinned version of a table."""
        return self.table(name).notes(self.stamp(name))

    def last_keys(self, names: Iterable[str]) -> dict[str, int]:
        """Return the maximum key of each given table known to have contiguous keys from 1."""
        table_metrics = {
            name: self.notes(name).get(WRITE_METRICS_KEY, {}) for name in names
        }
        return {
            name: metrics["row_count"]
            for name, metrics in table_metrics.items()
            if metrics.get("dense")
        }

    def unfinished(self, names: Iterable[str]) -> list[str]:
        """Return the tables in ``names`` that are missing or incomplete."""
        unopened = (name for name in names if name not in self._opened)
        return [
            name for name in unopened if not self.table(name).exists(self.stamp(name))
        ]

    def require(self, names: Iterable[str]) -> None:
        """Raise an error listing any of the given tables that are missing."""
        if missing := self.unfinished(names):
            raise self._lacking(missing)

    def require_settled(self, names: Iterable[str]) -> None:
        """Raise if any of the given tables is missing or a newer refresh has started."""
        self.require(names)
        if Run.latest_in(self.started).refresh != self.run.refresh:
            raise RuntimeError(
                f"Finish the refresh of {self.folder} before loading anything else"
            )

    def _lacking(self, names: Iterable[str]) -> MissingTableError:
        return MissingTableError(
            f"The warehouse in {self.folder} lacks {', '.join(names)}; run or resume a refresh"
        )


class LiveWarehouse(Warehouse):
    """Tables as lazy query plans over the source, with natural keys in place of surrogate keys."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        options: LoadOptions = DEFAULT_OPTIONS,
    ):
        self.spark = spark
        self.source = open_source(spark, source)
        self.options = options
        self._planned: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._planned:
            require_columns(
                self.source, get_required_source_columns(name, self.options.link)
            )
            builder = LazyTableBuilder(
                self.spark, self.source, self._inputs_of(name), self.options
            )
            self._planned[name] = builder.build(name)
        return self._planned[name]

    def lifecycles(self) -> DataFrame:
        services = service_lifecycles(self.spark, self.source)
        return services.withColumn("courier_key", col("courier_id"))

    def description_counts(self) -> DataFrame:
        # Weight each incident by its number of matching services to avoid join fan-out.
        require_columns(
            self.source, get_required_source_columns(INCIDENTS, self.options.link)
        )
        services = self.source["services"]
        if self.options.link is Link.SERVICE:
            weights = services.select("service_id", lit(1).alias("count"))
        else:
            weights = services.groupBy("customer_id").count()
        incidents = self.source["incidents"].drop(
            "occurred_at", "courier_id", "incident_type_id"
        )
        joined_df = facts.join_incidents_to_services(
            self.source, incidents, weights, self.options.link
        )
        return joined_df.groupBy("description").agg(F.sum("count").alias("occurrences"))

    def demand_census(self) -> DataFrame:
        services = facts.with_linked_site(self.source["services"], self.options.link)
        return services.selectExpr("customer_id AS customer_key", "site_id AS site_key")

    def names_of(self, entity: str) -> DataFrame:
        key_expr = f"{entity}_id AS {entity}_key"
        return self.source[f"{entity}s"].selectExpr(
            key_expr, f"{entity}_id", f"{entity}_name"
        )

    def _inputs_of(self, name: str) -> Tables:
        """Return the upstream tables for ``name``, reduced to key lookups where possible.

        Spark prunes unused columns, but not the joins that produce them.
        """
        if name in DIMENSIONS:
            return {}
        source = self.source
        parents = TABLES[name].parents
        id_sources = {
            entity: source[f"{entity}s"] for entity in ("customer", "courier")
        }
        if "site_key" in parents:
            id_sources["site"] = get_valid_site_ids(
                source["sites"], source["cities"], source["departments"]
            )
        key_lookups = {
            f"dim_{entity}": df.selectExpr(
                f"{entity}_id", f"{entity}_id AS {entity}_key"
            )
            for entity, df in id_sources.items()
        }
        return ChainMap(key_lookups, self)


def open_warehouse(
    spark: SparkSession, location: Source, options: LoadOptions | None = None
) -> Warehouse:
    """Open the warehouse stored at ``location``, or a live one if it is an operational source.

    Raises ``ValueError`` if the warehouse was loaded with a different link strategy than requested.
    """
    if isinstance(location, str) and not location.startswith(DATABASE_SCHEME):
        stored = StoredWarehouse(spark, location)
        location = stored if stored.started.exists() else location
    if not isinstance(location, Warehouse):
        return LiveWarehouse(spark, location, options or DEFAULT_OPTIONS)
    if options and options.link is not location.options.link:
        raise ValueError(
            f"This warehouse was not loaded with the {options.link.value} link"
        )
    return location
