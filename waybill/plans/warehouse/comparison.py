"""Compare two stored warehouses, ignoring surrogate key values, to validate a migration."""

from collections.abc import Mapping
from itertools import compress

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    expr,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from waybill.operators.joins import resolve_keys
from waybill.operators.shaping import union_all, union_labeled
from waybill.plans.warehouse.build import NATURAL_IDS
from waybill.plans.warehouse.model import HOURLY, INCIDENTS, TABLES
from waybill.plans.warehouse.store import StoredWarehouse
from waybill.runtime import run_concurrently

# The column that identifies each table's records after foreign keys are resolved to natural IDs.
RECORD_IDS = {**NATURAL_IDS, INCIDENTS: "incident_key"}


def compare_warehouses(old: StoredWarehouse, new: StoredWarehouse) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` record across all tables.

    A record is the group of rows in a table that share a natural ID. It has changed if its row
    count differs or any column does (listed in ``changed_columns``). Primary keys and load dates
    are ignored, foreign keys are compared by the natural ID they reference, and comparisons are
    null-safe. Neither warehouse is modified.
    """
    for warehouse in (old, new):
        warehouse.require(TABLES)
    shared_max_keys = _find_identically_keyed_dimensions(old, new)
    diffs = run_concurrently(
        old.spark, lambda name: _diff_table(old, new, name, shared_max_keys), TABLES
    )
    return union_labeled(dict(zip(TABLES, diffs)), "table_name")


def _find_identically_keyed_dimensions(
    old: StoredWarehouse, new: StoredWarehouse
) -> dict[str, int]:
    """Return the max key of each gap-free dimension with the same key mapping in both warehouses.

    Foreign keys to these dimensions are equal if and only if their IDs are, so they need no lookup.
    """
    old_max_keys, new_max_keys = (
        warehouse.last_keys(TABLES[HOURLY].parents.values()) for warehouse in (old, new)
    )

    def has_same_key_mapping(name: str) -> bool:
        columns = TABLES[name].primary_key, RECORD_IDS[name]
        key_mappings = union_all(
            warehouse[name].select(*columns) for warehouse in (old, new)
        ).toDF("key", "id")
        keys_match = expr("count(id) = 2 AND min(key) = max(key) AS paired")
        return key_mappings.groupBy("id").agg(keys_match).filter("NOT paired").isEmpty()

    candidate_dims = [
        name for name in old_max_keys if old_max_keys[name] == new_max_keys.get(name)
    ]
    matching_dims = compress(
        candidate_dims,
        run_concurrently(old.spark, has_same_key_mapping, candidate_dims),
    )
    return {name: old_max_keys[name] for name in matching_dims}


def _diff_table(
    old: StoredWarehouse,
    new: StoredWarehouse,
    name: str,
    shared_max_keys: Mapping[str, int],
) -> DataFrame:
    """Diff two versions of a table in one shuffle, collecting only differing records into arrays."""
    columns = sorted(
        set(TABLES[name].schema.names) - {TABLES[name].primary_key, "load_date"}
    )
    old_df, new_df = (
        _rows(warehouse, name, columns, shared_max_keys) for warehouse in (old, new)
    )
    combined_df = old_df.selectExpr(
        *columns, "count AS old_rows", "0L AS new_rows"
    ).union(new_df.selectExpr(*columns, "0L AS old_rows", "count AS new_rows"))
    # Rows with a null ID form one separate record on each side.
    record_id = col(RECORD_IDS[name])
    record_key = {
        "id": record_id,
        "unmatched": record_id.isNull() & (col("new_rows") > 0),
    }
    count_exprs = [
        F.sum(count_col).alias(count_col) for count_col in ("old_rows", "new_rows")
    ]
    row_variants = (
        combined_df.withColumns(record_key)
        .repartition("id")
        .groupBy(*record_key, *columns)
        .agg(*count_exprs)
    )

    record_window = Window.partitionBy(*record_key)
    row_count_changed = expr("sum(old_rows - new_rows)").over(record_window) != 0
    has_unmatched_variant = (
        expr("min(least(old_rows, new_rows))").over(record_window) == 0
    )
    collect_exprs = (
        collect_list(when(col(f"{side}_rows") > 0, struct(*columns))).alias(side)
        for side in ("old", "new")
    )

    def get_name_if_changed(column: str) -> Column:
        old_values, new_values = (
            sort_array(array_distinct(col(side)[column])) for side in ("old", "new")
        )
        return when(
            (least("old_rows", "new_rows") > 0) & (old_values != new_values), column
        )

    change_type = when(col("old_rows") == 0, "added").when(
        col("new_rows") == 0, "removed"
    )
    return (
        row_variants.withColumn("differs", row_count_changed | has_unmatched_variant)
        .filter("differs")
        .groupBy(*record_key)
        .agg(*count_exprs, *collect_exprs)
        .select(
            col("id").cast("string").alias("record_id"),
            change_type.otherwise("changed").alias("change_type"),
            "old_rows",
            "new_rows",
            array_compact(array(*map(get_name_if_changed, columns))).alias(
                "changed_columns"
            ),
        )
    )


def _rows(
    warehouse: StoredWarehouse,
    name: str,
    columns: list[str],
    shared_max_keys: Mapping[str, int],
) -> DataFrame:
    """Return a table with comparable foreign keys. Each row represents ``count`` identical rows."""
    df = warehouse[name].select(*columns)
    # Only the incident fact is loaded with duplicate rows, and it has many, so pre-aggregate it.
    has_duplicates = name == INCIDENTS
    df = (
        df.groupBy(*columns).count()
        if has_duplicates
        else df.withColumn("count", lit(1))
    )
    lookups, key_exprs = {}, {}
    for key, parent in TABLES[name].parents.items():
        if parent in shared_max_keys:
            key_exprs[key] = when(
                col(key).between(1, shared_max_keys[parent]), col(key)
            )
        else:
            lookups[key] = warehouse[parent].select(
                key, col(RECORD_IDS[parent]).alias(f"{key}_id")
            )
            key_exprs[key] = col(f"{key}_id")
    return resolve_keys(df, lookups, by_hash=True).withColumns(key_exprs)
