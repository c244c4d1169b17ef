"""Sync a partitioned Parquet directory with a DataFrame, rewriting only changed partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from waybill.runtime import materialize
from waybill.sources.files import Folder


def sync_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    only: Collection[date | int] | None = None,
) -> DataFrame:
    """Sync the dataset at ``path`` with ``df``, overwriting only the partitions that differ.

    ``partition_col`` is a non-null, low-cardinality date or integer column, such as a month. If
    ``only`` is given, ``df`` covers just those partitions; the rest are counted but not modified.
    Returns one row per existing or new partition: ``rows_before``, ``rows_after``, ``rewritten``.
    The diff is computed against the stored data, so a rerun completes an interrupted sync.
    """
    spark = df.sparkSession
    source_df = materialize(df)
    target_df = source_df.limit(0)
    if Folder(spark, path).exists():
        target_df = spark.read.schema(source_df.schema).parquet(path)
    in_scope = lit(True) if only is None else col(partition_col).isin(list(only))
    skipped_counts = target_df.filter(~in_scope).groupBy(partition_col).count()
    skipped_summary = skipped_counts.select(partition_col, "count", "count", lit(False))
    summary = materialize(
        _compare_partitions(target_df.filter(in_scope), source_df, partition_col).union(
            skipped_summary
        )
    )

    changed_partitions = summary.filter("rewritten").collect()
    partitions_to_write = [
        row[partition_col] for row in changed_partitions if row.rows_after
    ]
    if partitions_to_write:
        (
            source_df.filter(col(partition_col).isin(partitions_to_write))
            .hint("rebalance", partition_col)
            .write.partitionBy(partition_col)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(path, mode="overwrite")
        )
    # Dynamic overwrite skips partitions that receive no rows, so truncate those by path.
    empty_df = source_df.drop(partition_col).limit(0)
    for partition_value in (
        row[partition_col] for row in changed_partitions if not row.rows_after
    ):
        empty_df.write.parquet(
            f"{path}/{partition_col}={partition_value}", mode="overwrite"
        )
    return summary.orderBy(partition_col)


def _compare_partitions(
    target_df: DataFrame, source_df: DataFrame, partition_col: str
) -> DataFrame:
    """Return each partition's before and after row counts, and whether its row multisets differ."""
    combined_df = target_df.withColumn("_new", lit(False)).unionByName(
        source_df.withColumn("_new", lit(True))
    )
    row_counts = combined_df.groupBy(*source_df.columns).agg(
        count_if(~col("_new")).alias("_before"), count_if("_new").alias("_after")
    )
    return row_counts.groupBy(partition_col).agg(
        F.sum("_before").alias("rows_before"),
        F.sum("_after").alias("rows_after"),
        bool_or(col("_before") != col("_after")).alias("rewritten"),
    )
