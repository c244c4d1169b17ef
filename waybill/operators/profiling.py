"""Data profiles as DataFrames, each computed in a single pass over the table."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from waybill.functions.numbers import percent
from waybill.operators.groups import first_n_per_group
from waybill.operators.joins import HotKeys, join_lookup
from waybill.operators.shaping import explode_records, quoted


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column of counts, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def compute_column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, non-null count and null count."""
    column_stats = explode_records(
        {
            "column_name": name,
            "data_type": data_type,
            "non_null_rows": count(quoted(name)),
        }
        for name, data_type in df.dtypes
    )
    return (
        df.select(column_stats, count("*").alias("_rows"))
        .withColumn("null_rows", col("_rows") - col("non_null_rows"))
        .drop("_rows")
    )


def profile_keys(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return the row count and each key's exact distinct count, minimum and maximum.

    For pre-aggregated input, ``weight_col`` holds the number of source rows each row represents.
    """
    row_count = sum_or_zero(weight_col) if weight_col else count("*")
    return df.select(
        explode_records(
            {
                "column_name": key,
                "row_count": row_count,
                "distinct_keys": count_distinct(key),
                "min_key": F.min(key),
                "max_key": F.max(key),
            }
            for key in keys
        )
    )


def find_most_frequent_values(
    df: DataFrame, columns: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` most frequent values per column, breaking ties by ascending value.

    The columns must share a data type.
    """
    counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("occurrences"))
    )
    order = [desc("occurrences"), "value"]
    return first_n_per_group(counts_df, ["column_name"], order, n, "value_rank")


def compute_completeness(
    df: DataFrame, columns: Mapping[str, str], label_col: str
) -> DataFrame:
    """Count the non-null (``reached``) and null (``missing``) rows of each labeled column."""
    return df.select(
        explode_records(
            {
                label_col: label,
                "reached": count(column),
                "reached_pct": percent(count(column), count("*")),
                "missing": count("*") - count(column),
            }
            for label, column in columns.items()
        )
    )


def find_sequence_violations(
    df: DataFrame, key: str, stages: Mapping[str, str]
) -> DataFrame:
    """Return one row per pair of adjacent stages whose timestamps are out of order.

    ``stages`` maps stage names, in their expected order, to timestamp columns. A stage with a null
    timestamp is skipped, so the stages on either side of it are compared. No shuffle is needed.
    """
    stage_structs = [
        when(
            isnotnull(column), struct(lit(name).alias("stage"), col(column).alias("at"))
        )
        for name, column in stages.items()
    ]
    stage_pairs = explode_records(
        {"earlier": stage, "later": coalesce(*stage_structs[index + 1 :])}
        for index, stage in enumerate(stage_structs[:-1])
    )
    return (
        df.select(key, stage_pairs)
        .filter(col("earlier.at") > col("later.at"))
        .select(
            key,
            col("earlier.stage").alias("earlier_stage"),
            col("later.stage").alias("later_stage"),
            col("earlier.at").alias("earlier_stage_at"),
            col("later.at").alias("later_stage_at"),
        )
    )


class LookupStep(NamedTuple):
    """A left join to ``dimension`` on the shared join key ``on``."""

    name: str
    dimension: DataFrame
    on: str


def audit_lookup_joins(df: DataFrame, steps: Sequence[LookupStep]) -> DataFrame:
    """Report the input, output and unmatched row counts for each left join in a chain.

    The full joins are not executed. Each row is joined to its match count in every dimension,
    and the totals are sums of running products, so even a huge fan-out is cheap to detect.
    """
    joined_df = df
    fanout = lit(1).cast("long")
    records = []
    for position, step in enumerate(steps, start=1):
        match_count_col = f"_matches_{position}"
        key_counts_df = step.dimension.groupBy(step.on).agg(
            count("*").alias(match_count_col)
        )
        joined_df = join_lookup(
            joined_df, key_counts_df, step.on, hot=HotKeys(df, step.on)
        )
        fanout_after = fanout * coalesce(match_count_col, lit(1))
        records.append(
            {
                "lookup_order": position,
                "dimension_name": step.name,
                "rows_before": sum_or_zero(fanout),
                "rows_after": sum_or_zero(fanout_after),
                "unmatched_rows": sum_or_zero(when(isnull(match_count_col), fanout)),
            }
        )
        fanout = fanout_after
    return joined_df.select(explode_records(records))
