"""Exact percentiles of integers, for groups of any size.

Spark's ``percentile`` keeps all of a group's distinct values in one task's memory. These
operators select by rank instead: they count the values per block, find the few blocks that contain
the target ranks, and search only those blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, shiftright

from waybill.operators.joins import join_null_safe, join_lookup

BLOCK_BITS = 12
IQR_MULTIPLIER = 1.5
_RANK_BOUNDS = ("floor", "ceil")


def build_histogram(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences (``weight``) of each non-null integer in ``value_col`` per group."""
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*by, col(value_col).alias("value"))
        .agg(count("*").alias("weight"))
    )


def _covers_rank_sql(bound: str, quantile: float) -> str:
    """Return a SQL predicate for whether a row covers the ``floor`` or ``ceil`` rank of a quantile."""
    return f"{bound}((n - 1) * {quantile}D) BETWEEN _below AND _below + weight - 1"


def _interpolate_percentile(quantile: float) -> Column:
    lower, upper = (
        f"max(if({_covers_rank_sql(bound, quantile)}, value, NULL))"
        for bound in _RANK_BOUNDS
    )
    return expr(f"{lower} + ({upper} - {lower}) * ((n - 1) * {quantile}D % 1)")


def summarize_histogram(
    histogram_df: DataFrame, by: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n``, ``total``, ``minimum``, ``maximum`` and percentiles for each group.

    ``histogram_df`` is the output of :func:`build_histogram`.
    Percentile ``p`` is interpolated linearly at position ``p * (n - 1)`` of the sorted values.
    """
    blocked_df = histogram_df.withColumn("_block", shiftright("value", BLOCK_BITS))
    weight_sum = F.sum("weight")
    group_window = Window.partitionBy(*by)
    covers_target_rank = " OR ".join(
        _covers_rank_sql(bound, p)
        for p in percentiles.values()
        for bound in _RANK_BOUNDS
    )
    target_blocks_df = (
        blocked_df.groupBy(*by, "_block")
        .agg(
            weight_sum.alias("weight"),
            F.sum(col("value").cast("decimal(20,0)") * col("weight")).alias("total"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
        .withColumns(
            {
                "n": weight_sum.over(group_window),
                "total": F.sum("total").over(group_window),
                "minimum": F.min("minimum").over(group_window),
                "maximum": F.max("maximum").over(group_window),
                "_below": weight_sum.over(group_window.orderBy("_block"))
                - col("weight"),
            }
        )
        .filter(covers_target_rank)
        .drop("weight")
    )
    block_window = Window.partitionBy(*by, "_block").orderBy("value")
    return (
        join_null_safe(blocked_df, target_blocks_df, [*by, "_block"], "inner")
        .withColumn(
            "_below", col("_below") + weight_sum.over(block_window) - col("weight")
        )
        .groupBy(*by, "n", "total", "minimum", "maximum")
        .agg(
            *(
                _interpolate_percentile(quantile).alias(name)
                for name, quantile in percentiles.items()
            )
        )
    )


def compute_upper_fences(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's Tukey ``fence``, Q3 + 1.5 * (Q3 - Q1), from :func:`build_histogram` output."""
    quartiles_df = summarize_histogram(histogram_df, by, {"q1": 0.25, "q3": 0.75})
    upper_fence = col("q3") + IQR_MULTIPLIER * (col("q3") - col("q1"))
    return quartiles_df.select(*by, upper_fence.alias("fence"))


def trim_outliers(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Keep the rows at or below their group's upper ``fence``, which is added as a column.

    There is no lower fence. Rows with a null value or group key are dropped. ``df`` is read
    more than once, so materialize it if it is expensive to compute.
    """
    fences_df = compute_upper_fences(build_histogram(df, by, value_col), by)
    return join_lookup(df, fences_df, by, "inner").filter(
        col(value_col) <= col("fence")
    )
