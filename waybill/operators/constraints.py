"""Table definitions and validation of the constraints a database would normally enforce."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from waybill.operators.shaping import (
    explode_records,
    create_label_df,
    quoted,
    union_all,
    union_labeled,
)

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
NOT_NULL = "not_null"
MAX_LENGTH = "max_length"


@dataclass(frozen=True)
class Field:
    """A column definition. ``parent`` makes it a foreign key to that table's same-named column."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableDefinition:
    """A table's ordered columns. The first column is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def parents(self) -> dict[str, str]:
        """The parent table referenced by each foreign key column."""
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def row_rules(self) -> dict[tuple[str, str], str]:
        """SQL predicates that match row-level violations, keyed by column and rule."""
        rules = {}
        for field in self.fields:
            if field.required:
                rules[field.name, NOT_NULL] = f"{quoted(field.name)} IS NULL"
            if field.max_length:
                rules[field.name, MAX_LENGTH] = (
                    f"length({quoted(field.name)}) > {field.max_length}"
                )
        return rules

    @property
    def row_counts(self) -> dict[str, str]:
        """SQL aggregates that count all rows and rows with a null primary or foreign key."""
        keys = ", ".join(map(quoted, [self.primary_key, *self.parents]))
        return {"row_count": "count(*)", "unresolved_rows": f"count(*) - count({keys})"}

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(f"{f.name} {f.data_type}" for f in self.fields)
        )


def count_orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, null rows, orphan rows and distinct orphan ids per foreign key column.

    All columns are aggregated by value in one pass, so each distinct value is joined only once.
    """
    join_keys = ["column_name", "id"]
    key_counts = df.unpivot([], list(parents), *join_keys).groupBy(*join_keys).count()
    parent_keys = union_labeled(
        {
            name: table.selectExpr(f"{quoted(name)} AS id")
            for name, table in parents.items()
        },
        "column_name",
    )
    column_labels = create_label_df(df.sparkSession, "column_name", parents)
    return (
        key_counts.join(
            parent_keys.distinct().withColumn("known", lit(True)), join_keys, "left"
        )
        .unionByName(column_labels, allowMissingColumns=True)
        .selectExpr(
            *join_keys,
            "ifnull(count, 0) AS n",
            "id IS NOT NULL AND known IS NULL AS orphan",
        )
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(if(id IS NULL, n, 0)) AS null_rows"),
            expr("sum(if(orphan, n, 0)) AS orphan_rows"),
            expr("count_if(orphan) AS orphan_ids"),
        )
    )


def count_violations(
    df: DataFrame, definition: TableDefinition, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per constraint in ``definition`` with the number of rows that violate it.

    ``tables`` holds the referenced parent tables. A null foreign key is not a foreign key violation.
    """

    def build_rule(column: str, name: str, count_sql: str) -> dict[str, Column | str]:
        return {"column_name": column, "rule_name": name, "violations": expr(count_sql)}

    key = definition.primary_key
    invalid_keys = df.groupBy(key).count().filter(f"{quoted(key)} IS NULL OR count > 1")
    results = [
        invalid_keys.select(
            explode_records([build_rule(key, PRIMARY_KEY, "ifnull(sum(count), 0)")])
        )
    ]

    row_rules = [
        build_rule(*rule_key, f"count_if({predicate})")
        for rule_key, predicate in definition.row_rules.items()
    ]
    if row_rules:
        results.append(df.select(explode_records(row_rules)))

    if definition.parents:
        parents = {
            column: tables[table] for column, table in definition.parents.items()
        }
        results.append(
            count_orphan_keys(df, parents).select(
                "column_name",
                lit(FOREIGN_KEY).alias("rule_name"),
                col("orphan_rows").alias("violations"),
            )
        )
    return union_all(results)


class WriteMetrics:
    """Collects row and constraint violation counts during a write to avoid rereading the table.

    Keys can also be validated during the write if they are *dense*: 1 up to the row count.
    ``last_keys`` holds the maximum key of each parent table with dense keys.
    """

    def __init__(self, definition: TableDefinition, last_keys: Mapping[str, int]):
        self._definition = definition
        self._last_keys = last_keys
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``. Write the result before reading any metrics."""
        definition = self._definition
        key = quoted(self._definition.primary_key)
        # XOR hash(key) with hash(key - 1) across all rows. The checksum telescopes to
        # hash(row count) ^ hash(0) only if every key from 1 to the row count appears exactly once.
        checksum = f"ifnull(bit_xor(xxhash64(bigint({key})) ^ xxhash64(try_subtract({key}, 1L))), 0)"
        out_of_range_counts = (
            f"count_if({quoted(column)} NOT BETWEEN 1 AND {self._last_keys.get(parent, 0)})"
            for column, parent in definition.parents.items()
        )
        metrics = {
            **definition.row_counts,
            "dense": f"count({key}) = count(*) AND {checksum} = xxhash64(count(*)) ^ xxhash64(0L)",
            "strays": " + ".join(["count_if(false)", *out_of_range_counts]),
            **{
                " ".join(rule_key): f"count_if({predicate})"
                for rule_key, predicate in definition.row_rules.items()
            },
        }
        metric_exprs = (expr(metric).alias(name) for name, metric in metrics.items())
        return df.observe(self._observation, *metric_exprs)

    @cached_property
    def _observed(self) -> dict[str, int]:
        return self._observation.get

    def summary(self) -> dict[str, int]:
        """Return ``row_count``, ``unresolved_rows`` and whether the primary key is ``dense``."""
        return {
            name: self._observed[name]
            for name in (*self._definition.row_counts, "dense")
        }

    def violations(
        self, written_df: DataFrame, tables: Mapping[str, DataFrame]
    ) -> list[tuple[str, str, int]]:
        """Return ``(column, rule, count)`` per violated constraint, as in :func:`count_violations`.

        ``written_df`` is scanned only if the observed metrics cannot confirm that its keys are valid.
        """
        if self._observed["dense"] and not self._observed["strays"]:
            rules = self._definition.row_rules
            counts = [
                (*rule_key, self._observed[" ".join(rule_key)]) for rule_key in rules
            ]
        else:
            counts = count_violations(written_df, self._definition, tables).collect()
        return [(column, rule, count) for column, rule, count in counts if count]
