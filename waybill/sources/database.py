"""JDBC reads and writes for SQL databases."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing
from functools import cached_property
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from waybill.functions.clock import clock_text
from waybill.operators.constraints import TableDefinition
from waybill.operators.shaping import conform_to_schema
from waybill.runtime import jvm_class, materialize
from waybill.sources.splits import build_balanced_predicates

CONFIG_PREFIX = "spark.waybill.database"
DEFAULT_OPTIONS = {"fetchsize": "10000", "batchsize": "10000", "numPartitions": "8"}

_JDBC_UTILS = "execution.datasources.jdbc.JdbcUtils"
_JDBC_OPTIONS = "execution.datasources.jdbc.JdbcOptionsInWrite"


class TableConstraints(NamedTuple):
    """A table's primary key, foreign key and NOT NULL columns, as enforced by the database."""

    primary: list[str]
    foreign: list[str]
    required: list[str]


class Database:
    """A database accessed with Spark JDBC ``options``. ``numPartitions`` caps open connections."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self._options = {**DEFAULT_OPTIONS, "preferTimestampNTZ": "true", **options}

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Database":
        """Create an instance from ``spark.waybill.database.<name>.url``, ``.user`` and so on."""
        prefix = f"{CONFIG_PREFIX}.{name}."
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise LookupError(
                f"The database '{name}' is not configured: set {prefix}url"
            )
        return cls(spark, options)

    def read_table(
        self,
        table: str,
        schema: StructType | None = None,
        split_by: str | Sequence[str] | None = None,
        bounds_from: str | None = None,
    ) -> DataFrame:
        """Read a table or view, range-partitioned on the numeric or date column ``split_by``.

        Every row is read exactly once, and partitions have roughly equal row counts. If
        ``split_by`` lists several columns, each subdivides the skewed values of the previous one.
        ``bounds_from`` names a cheaper table with those columns to compute partition bounds from.
        If ``schema`` is given, the result has exactly its columns and types, and a column missing
        from the database is an error. TIME columns are returned as ``HH:mm:ss`` strings.
        """
        partition_columns = [split_by] if isinstance(split_by, str) else split_by
        bounds_table = bounds_from or table
        df = (
            self._load_split(table, partition_columns, bounds_table)
            if partition_columns
            else self._load(table)
        )
        df = df.withColumns(
            {name: clock_text(df[name]) for name in _get_time_columns(df.schema)}
        )
        if schema is None:
            return df
        return conform_to_schema(df.select(*schema.names), schema)

    def read_query(
        self,
        query: str,
        schema: StructType | None = None,
        split_by: str | Sequence[str] | None = None,
        bounds_from: str | None = None,
    ) -> DataFrame:
        """Push a query down to the database and read its result; see :meth:`read_table`."""
        return self.read_table(f"({query}) result_rows", schema, split_by, bounds_from)

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to a table, creating it if needed. Task retries can insert duplicates."""
        self._writer(df, table).mode("append").save()

    def replace(self, df: DataFrame, table: str) -> None:
        """Materialize ``df``, then drop the table if it exists and recreate it from the result."""
        self._write_counted(materialize(df), table, "overwrite")

    def reload(self, df: DataFrame, table: str) -> None:
        """Materialize ``df``, then reload a single table with :meth:`reload_together`."""
        self.reload_together({table: materialize(df)})

    def reload_together(
        self, tables: Mapping[str, DataFrame], parents: Collection[str] = ()
    ) -> None:
        """Truncate and reload existing tables, preserving their definitions, grants and indexes.

        ``parents`` are the tables that foreign keys may reference, and must come first in
        ``tables``. Tables are emptied in reverse order and loaded in order, so constraints stay
        enforced throughout. Rerunning after any failure repairs the tables. Column names are
        matched case-insensitively, as some databases store identifiers in uppercase. TIME columns
        accept ``HH:mm:ss`` strings.
        """
        conformed = {table: self._fitted(df, table) for table, df in tables.items()}
        # Databases reject TRUNCATE on a table referenced by a foreign key.
        self.execute(
            *(
                (
                    f"DELETE FROM {table}"
                    if table in parents
                    else self._dialect.getTruncateQuery(table)
                )
                for table in reversed(conformed)
            )
        )
        for table, df in conformed.items():
            self._write_counted(df, table, "append")

    def recreate(self, definitions: Sequence[TableDefinition]) -> None:
        """Drop the given tables and recreate them empty, with key and NOT NULL constraints.

        Parent tables must precede the tables that reference them. A foreign key is omitted if its
        parent is in neither ``definitions`` nor the database. Text columns have no declared length.
        """
        names = [definition.name for definition in definitions]
        external_parents = {
            parent for table_def in definitions for parent in table_def.parents.values()
        } - set(names)
        known_tables = {*names, *filter(self.has_table, external_parents)}
        self.execute(
            *(f"DROP TABLE {name}" for name in reversed(names) if self.has_table(name)),
            *(
                self._create_statement(definition, known_tables)
                for definition in definitions
            ),
        )

    def execute(self, *statements: str) -> None:
        """Execute statements that return no rows in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def has_table(self, table: str) -> bool:
        with self._connect() as connection:
            return self._spark_class(_JDBC_UTILS).tableExists(
                connection, self._jvm_options(table)
            )

    def declared_keys(self, table: str) -> TableConstraints:
        """Read the constraints of a table in the current schema from the database catalog."""

        def iter_values(
            result_set: JavaObject, column: str, skip_flag: str | None = None
        ) -> Iterator[str]:
            while result_set.next():
                if not (skip_flag and result_set.getInt(skip_flag)):
                    yield result_set.getString(column)

        with self._connect() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            table_ref = connection.getCatalog(), connection.getSchema(), stored_name
            return TableConstraints(
                list(iter_values(metadata.getPrimaryKeys(*table_ref), "COLUMN_NAME")),
                list(
                    iter_values(metadata.getImportedKeys(*table_ref), "FKCOLUMN_NAME")
                ),
                list(
                    iter_values(
                        metadata.getColumns(*table_ref, "%"),
                        "COLUMN_NAME",
                        skip_flag="NULLABLE",
                    )
                ),
            )

    def _create_statement(
        self, definition: TableDefinition, known_tables: Collection[str]
    ) -> str:
        quote = self._dialect.quoteIdentifier
        column_defs = []
        constraints = []
        for field in definition.fields:
            spark_type = self._spark_class("types.DataType").fromDDL(field.data_type)
            jdbc_type = self._spark_class(_JDBC_UTILS).getJdbcType(
                spark_type, self._dialect
            )
            name = quote(field.name)
            is_primary_key = field.name == definition.primary_key
            null_clause = " NOT NULL" if field.required or is_primary_key else ""
            column_defs.append(
                f"{name} {jdbc_type.databaseTypeDefinition()}{null_clause}"
            )
            if is_primary_key:
                constraints.append(f"PRIMARY KEY ({name})")
            if field.parent in known_tables:
                constraints.append(f"FOREIGN KEY ({name}) REFERENCES {field.parent}")
        return (
            f"CREATE TABLE {definition.name} ({', '.join(column_defs + constraints)})"
        )

    def _fitted(self, df: DataFrame, table: str) -> DataFrame:
        target_schema = self._load(table).schema
        target_names = {name.lower(): name for name in target_schema.names}
        renamed_df = df.toDF(
            *(target_names.get(name.lower(), name) for name in df.columns)
        )
        time_columns = [
            name
            for name in _get_time_columns(target_schema)
            if name in renamed_df.columns
        ]
        timestamp_exprs = {
            name: concat(lit("1970-01-01 "), renamed_df[name]) for name in time_columns
        }
        return conform_to_schema(renamed_df.withColumns(timestamp_exprs), target_schema)

    def _write_counted(self, df: DataFrame, table: str, mode: str) -> None:
        """Write ``df`` and verify the row count, as a task retried after commit duplicates rows."""
        self._writer(df, table).mode(mode).save()
        expected_count = df.count()
        (actual_count,) = self.read_query(
            f'SELECT COUNT(*) AS "loaded" FROM {table}'
        ).first()
        if actual_count != expected_count:
            raise RuntimeError(
                f"{table} holds {actual_count} rows instead of {expected_count}; load it again"
            )

    @cached_property
    def _dialect(self) -> JavaObject:
        return self._spark_class("jdbc.JdbcDialects").get(self._options["url"])

    def _spark_class(self, name: str) -> JavaObject:
        return jvm_class(self.spark, f"org.apache.spark.sql.{name}")

    def _jvm_options(self, table: str) -> JavaObject:
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": table}
        )
        return self._spark_class(_JDBC_OPTIONS)(scala_options)

    def _connect(self) -> closing:
        """Open a driver-side connection using the same connection factory as Spark tasks."""
        return closing(
            self._dialect.createConnectionFactory(self._jvm_options("unused")).apply(-1)
        )

    def _load(self, table: str) -> DataFrame:
        read_options = {**self._options, "dbtable": table}
        return self.spark.read.format("jdbc").options(**read_options).load()

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self._options, dbtable=table)

    def _load_split(
        self, table: str, partition_columns: Sequence[str], bounds_table: str
    ) -> DataFrame:
        predicates = build_balanced_predicates(
            lambda query: self.read_query(query).collect(),
            bounds_table,
            partition_columns,
            int(self._options["numPartitions"]),
        )
        return self.spark.read.jdbc(
            self._options["url"], table, predicates=predicates, properties=self._options
        )


def _get_time_columns(schema: StructType) -> list[str]:
    """Return the names of SQL TIME columns, which Spark reads as timestamps on 1970-01-01."""
    return [field.name for field in schema if field.metadata.get("logical_time_type")]
