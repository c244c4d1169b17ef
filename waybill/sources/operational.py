"""Schemas and readers for the courier company's operational tables."""

from abc import abstractmethod
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waybill.runtime import materialize
from waybill.sources.database import Database
from waybill.sources.files import read_parquet_column_names

DATABASE_SCHEME = "database:"

_CUSTOMER_COLUMNS = (
    "customer_id bigint, customer_type_id bigint, city_id bigint, customer_name string, "
    "tax_id string, sector string, email string, phone string, address string, contact_name string"
)
SCHEMAS = {
    "status_log": (
        "service_id bigint, status_id bigint, status_date date, status_time string, "
        "logged_at timestamp_ntz"
    ),
    "services": "service_id bigint, customer_id bigint, courier_id bigint, site_id bigint",
    "statuses": "status_id bigint, status_name string, description string",
    "incidents": (
        "incident_id bigint, occurred_at timestamp_ntz, courier_id bigint, "
        "incident_type_id bigint, description string, service_id bigint"
    ),
    "customers": _CUSTOMER_COLUMNS,
    "customer_types": "customer_type_id bigint, type_name string",
    "couriers": "courier_id bigint, joined_on date, left_on date, city_id bigint, active boolean",
    "sites": "site_id bigint, site_name string, address string, city_id bigint",
    "cities": "city_id bigint, city_name string, department_id bigint",
    "departments": "department_id bigint, department_name string",
    "status_uploads": "upload_id bigint, raw_line string",
    "customer_edits": f"edit_id bigint, effective_at timestamp_ntz, {_CUSTOMER_COLUMNS}",
}

# Not every source system has these columns. A missing one fails only the jobs that use it.
OPTIONAL_COLUMNS = ("status_log.logged_at", "services.site_id", "incidents.service_id")

# The log can be heavily skewed toward one service, so reads are partitioned by date and only
# high-volume dates are split further by service.
LOG_PARTITION_COLUMNS = ("status_date", "service_id")

STATUS_EXTRACT_SCHEMA = (
    "service_id bigint, customer_id bigint, courier_id bigint, status_id bigint, "
    "status_date date, status_time string"
)
STATUS_EXTRACT_QUERY = """
    SELECT entry."service_id", header."customer_id", header."courier_id",
           entry."status_id", entry."status_date", entry."status_time"
    FROM status_log entry
    JOIN services header ON header."service_id" = entry."service_id"
"""

Tables = Mapping[str, DataFrame]
Source = str | Tables


class MissingColumnsError(ValueError):
    """A source is missing columns that a job needs, listed in ``columns`` as ``table.column``."""

    def __init__(self, columns: list[str]):
        super().__init__(f"The source lacks {', '.join(columns)}")
        self.columns = columns


def get_required_columns(table: str) -> list[str]:
    """Return a source table's required columns as ``table.column`` names."""
    declared = (f"{table}.{column.split()[0]}" for column in SCHEMAS[table].split(", "))
    return [column for column in declared if column not in OPTIONAL_COLUMNS]


def require_columns(tables: Tables, columns: Iterable[str]) -> None:
    """Raise an error listing any of the given ``table.column`` names missing from the source."""

    def has_column(table: str, column: str) -> bool:
        is_lazy = isinstance(tables, SourceTables)
        return column in (
            tables.columns_of(table) if is_lazy else tables[table].columns
        )

    if missing := [
        column for column in sorted(set(columns)) if not has_column(*column.split("."))
    ]:
        raise MissingColumnsError(missing)


class SourceTables(Tables):
    """A mapping of operational tables by name, each opened lazily on first access.

    Missing columns are never filled with nulls: required ones raise and optional ones are omitted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}
        self._columns: dict[str, set[str]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            require_columns(self, get_required_columns(name))
            declared_schema = StructType.fromDDL(SCHEMAS[name])
            available_fields = [
                field
                for field in declared_schema
                if field.name in self.columns_of(name)
            ]
            self._opened.setdefault(
                name, self._open(name, StructType(available_fields))
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def columns_of(self, name: str) -> set[str]:
        """Return a table's actual column names in lowercase, without reading any rows."""
        if name not in self._columns:
            self._columns[name] = {column.lower() for column in self._inspect(name)}
        return self._columns[name]

    @abstractmethod
    def _inspect(self, name: str) -> list[str]:
        """Return a table's column names."""

    @abstractmethod
    def _open(self, name: str, schema: StructType) -> DataFrame:
        """Read one table with exactly the columns of ``schema``."""


class FolderSource(SourceTables):
    """Tables stored as ``<base_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark)
        self._folder = base_dir.rstrip("/")
        self._scans: dict[str, DataFrame] = {}

    def _inspect(self, name: str) -> list[str]:
        reader = self.spark.read.schema(SCHEMAS[name])
        self._scans[name] = reader.parquet(f"{self._folder}/{name}.parquet")
        return read_parquet_column_names(self._scans[name])

    def _open(self, name: str, schema: StructType) -> DataFrame:
        return self._scans[name].selectExpr(*schema.names)


class DatabaseSource(SourceTables):
    """Tables or views of a SQL database.

    Each is materialized once in the shared directory. This avoids repeated database scans and
    ensures that all steps and retried tasks of a job see the same rows.
    """

    def __init__(self, database: Database):
        super().__init__(database.spark)
        self._database = database

    def _inspect(self, name: str) -> list[str]:
        return self._database.read_table(name).columns

    def _open(self, name: str, schema: StructType) -> DataFrame:
        split_by = LOG_PARTITION_COLUMNS if name == "status_log" else schema.names[0]
        return materialize(self._database.read_table(name, schema, split_by))


def open_source(spark: SparkSession, source: Source) -> Tables:
    """Open a Parquet directory or ``database:<name>``. A DataFrame mapping is returned as is."""
    if isinstance(source, Mapping):
        return source
    if source.startswith(DATABASE_SCHEME):
        return DatabaseSource(
            Database.named(spark, source.removeprefix(DATABASE_SCHEME))
        )
    return FolderSource(spark, source)


def extract_status_log(database: Database) -> DataFrame:
    """Read the status log with customer and courier IDs via a pushed-down inner join to services."""
    schema = StructType.fromDDL(STATUS_EXTRACT_SCHEMA)
    return database.read_query(
        STATUS_EXTRACT_QUERY, schema, LOG_PARTITION_COLUMNS, bounds_from="status_log"
    )
