"""Per-group row selection, ranking and aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from waybill.operators.joins import join_lookup
from waybill.operators.windows import sum_before, with_running_aggregates
from waybill.runtime import materialize


def first_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's first non-null value per group, by ascending ``order`` with nulls last."""
    sort_key = struct(*(expr for name in order for expr in (isnull(name), col(name))))
    return df.groupBy(*by).agg(
        *(min_by(name, when(isnotnull(name), sort_key)).alias(name) for name in columns)
    )


def first_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes limits of up to 1,000 down to each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows overall, numbered from 1. Each partition emits at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias(rank_col), "*")


def collect_sorted_list(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each group's non-null values into an ascending array, keeping duplicates.

    Duplicates are shuffled as a single value with a count and expanded only in the output row.
    """
    return _expand_to_sorted_list(
        _count_values(df, by, value_col), by, value_col, output_col
    )


def collect_sorted_pages(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    size: int,
    block: Column
) -> DataFrame:
    """Paginate :func:`collect_sorted_list` into arrays of ``size`` values, with a 1-based ``page``.

    Only a group's last page can be shorter, and concatenating its pages gives the full list. No task
    holds an entire group: values are partitioned by ``block``, which must be non-decreasing in
    ``value_col``, and duplicates of a single value can span pages.
    """
    if size < 1:
        raise ValueError("A page must hold at least one value")
    value_counts = materialize(_count_values(df, by, value_col))
    count = col("_copies")
    offsets_df = with_running_aggregates(
        value_counts, by=by, order=value_col, block=block, _before=sum_before(count)
    )
    start = coalesce("_before", lit(0))
    page = col("page")
    page_bounds = (
        call_function("div", offset, lit(size)) + 1
        for offset in (start, start + count - 1)
    )
    count_in_page = least(start + count, page * size) - greatest(
        start, (page - 1) * size
    )
    paged_df = offsets_df.withColumn(
        "page", explode(sequence(*page_bounds))
    ).withColumn("_copies", count_in_page)
    return _expand_to_sorted_list(paged_df, [*by, "page"], value_col, output_col)


def _count_values(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_copies"))
    )


def _expand_to_sorted_list(
    value_counts: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    sorted_counts = sort_array(collect_list(struct(value_col, "_copies")))
    expanded = transform(
        sorted_counts,
        lambda entry: array_repeat(entry[value_col], entry["_copies"].cast("int")),
    )
    return value_counts.groupBy(*by).agg(flatten(expanded).alias(output_col))


def with_group_stats(df: DataFrame, by: Sequence[str], **stats: Column) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window that would put a whole group in one task.

    Null keys form their own group. ``df`` is read more than once, so materialize it if expensive.
    """
    keyed_df = df.withColumn("_group", struct(*by))
    group_stats = keyed_df.groupBy("_group").agg(
        *(stat.alias(name) for name, stat in stats.items())
    )
    return join_lookup(keyed_df, group_stats, "_group", "inner").drop("_group")


def top_rank_per_group(df: DataFrame, by: Sequence[str], metric_col: str) -> DataFrame:
    """Return the rows with the highest non-null ``metric_col`` in each group, including ties.

    Spark ranks within each input partition first, so only its top-ranked rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*by).orderBy(desc(metric_col)))
    ranked_df = df.filter(isnotnull(metric_col)).withColumn("_rank", rank)
    return ranked_df.filter(col("_rank") == 1).drop("_rank")
