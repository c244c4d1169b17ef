"""Helpers for conforming DataFrames to a schema, unioning them and generating rows."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence, stack, when
from pyspark.sql.types import StructField, StructType

from waybill.functions.literals import array_literal
from waybill.runtime import shuffle_partitions

COPIES_PER_BLOCK = 1024


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to the exact columns, column order and types of ``schema``.

    Columns are matched by name: extra ones are dropped and missing ones become null.
    """
    existing_cols = set(df.columns)

    def build_cast_sql(field: StructField) -> str:
        value = quoted(field.name) if field.name in existing_cols else "NULL"
        return (
            f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )

    return df.selectExpr(*map(build_cast_sql, schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labeled(dfs_by_label: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each one's label."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator for ``select`` that expands each input row into one row per record.

    A record maps output names to columns or literals. If the columns are aggregates, the
    table is scanned once and every record produces a row even when the table is empty.
    """
    records = list(records)
    names = list(records[0])
    values = [lit(record[name]) for record in records for name in names]
    return stack(lit(len(records)), *values).alias(*names)


def create_label_df(spark: SparkSession, name: str, labels: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one row per label, so that results can include empty categories."""
    values = explode(array_literal(list(labels), "string"))
    return spark.range(0, 1, numPartitions=1).select(values.alias(name))


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, spread_by: str | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    If counts can be very large, pass a column that identifies the row as ``spread_by``. Blocks of
    copies are then repartitioned before they are exploded, which avoids skew.
    """

    def explode_range(start: Column, end: Column, step: int) -> Column:
        return explode(
            when(start < end, sequence(start.cast("long"), end - 1, lit(step)))
        )

    blocks_df = df.withColumn(
        "_first", explode_range(lit(0), col(count_col), COPIES_PER_BLOCK)
    )
    if spread_by:
        blocks_df = blocks_df.repartition(
            shuffle_partitions(df.sparkSession), spread_by, "_first"
        )
    block_end = least(col("_first") + COPIES_PER_BLOCK, count_col)
    return blocks_df.withColumn(
        index_col, explode_range(col("_first"), block_end, 1)
    ).drop("_first")
