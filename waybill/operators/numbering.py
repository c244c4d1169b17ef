"""Gap-free row numbers for tables of any size.

A global ``row_number`` would sort everything in one task. Instead, rows are partitioned into fixed
ranges, which are sorted in parallel, and each range is offset by the row count of those before it.
Bounds and counts are computed from the keys alone. The full rows are shuffled once, and that shuffle
is read once.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    raise_error,
    sequence,
    spark_partition_id,
    when,
)

from waybill.functions.literals import array_literal
from waybill.operators.joins import is_broadcastable
from waybill.operators.ranges import RANGE_COLUMN, ROWS_PER_RANGE, RangePartitioner
from waybill.operators.shaping import quoted
from waybill.runtime import materialize

# ``monotonically_increasing_id`` stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33
_COUNT_MISMATCH_MESSAGE = "A range has more rows than were counted: the input has changed, or an id is repeated"


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    start: int = 1,
    keys: DataFrame | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Sort by ``order``, nulls last, and prepend a row number column that counts from ``start``.

    Tied rows get consecutive numbers, and heavily skewed sort keys are split across tasks.

    The key columns are computed before the full rows. Spark prunes the other columns for that, but
    not the joins that produce them. If ``df`` is expensive, pass a cheaper DataFrame with exactly
    the same keys as ``keys``, or one with a superset of them as ``census``. Row numbers are always
    unique: rows that were not counted raise an error.
    """
    keys = df if keys is None else keys
    partitioner = RangePartitioner(keys if census is None else census, order)
    assigned_df, assigned_keys_df = partitioner.place(df, keys)
    range_counts_df = assigned_keys_df.groupBy(RANGE_COLUMN).count()
    return _number_within_partitions(
        partitioner.shuffle(assigned_df), partitioner, range_counts_df, name, start
    )


def number_matching_rows(
    df: DataFrame, lookup_df: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Apply :func:`number_rows` to the rows whose first ``order`` column matches ``lookup_df``.

    A semi-join to a large table would shuffle the rows a second time. Instead, the keys are matched
    while the ranges are counted, and the matched keys are co-partitioned with their rows. A hot key
    spans many ranges, so it needs no salting.
    """
    join_key = order[0]
    lookup_df = lookup_df.select(join_key)
    if is_broadcastable(lookup_df):
        matched_df = df.join(broadcast(lookup_df), join_key, "semi").select(*df.columns)
        return number_rows(matched_df, order, name, start, census=df)

    partitioner = RangePartitioner(df, order)
    assigned_df, assigned_keys_df = partitioner.place(df, df)
    counts_df = materialize(
        assigned_keys_df.groupBy(join_key, RANGE_COLUMN)
        .count()
        .join(lookup_df, join_key, "semi")
    )
    # Spark would push a semi-join below the shuffle. With unique keys, an inner join is equivalent.
    matched_keys_df = partitioner.shuffle(counts_df.drop("count")).hint("merge")
    matched_df = (
        partitioner.shuffle(assigned_df)
        .join(matched_keys_df, [join_key, RANGE_COLUMN])
        .select(*assigned_df.columns)
    )
    return _number_within_partitions(
        matched_df,
        partitioner,
        counts_df.groupBy(RANGE_COLUMN).sum("count"),
        name,
        start,
    )


def number_weighted_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    weight_col: str,
    keys: DataFrame | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Expand each row into ``weight_col`` copies (at least one), numbered as in :func:`number_rows`.

    Copies are never shuffled or sorted. Each row is assigned an interval of row numbers, the numbers
    are split into equal chunks, and each task expands one chunk. ``keys`` must include ``weight_col``.
    """
    keys = df if keys is None else keys
    partitioner = RangePartitioner(keys if census is None else census, order)
    range_weights = dict(
        partitioner.locate(keys).groupBy(RANGE_COLUMN).sum(weight_col).collect()
    )
    offsets = list(
        accumulate(
            (range_weights.get(index, 0) for index in range(len(partitioner))),
            initial=0,
        )
    )
    offset_array = array_literal(offsets, "long")
    range_id = col(RANGE_COLUMN)

    # Break ties on all columns so that a retried task assigns every row the same interval.
    window = Window.partitionBy(RANGE_COLUMN).orderBy(
        *map(asc_nulls_last, [*order, *df.columns])
    )
    last_number = offset_array[range_id] + F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    validated_last_number = when(
        col("_last") <= offset_array[range_id + 1], col("_last")
    )
    chunk_size = ROWS_PER_RANGE
    chunk_ids_sql = f"sequence((_last - {quoted(weight_col)}) DIV {chunk_size}, (_last - 1) DIV {chunk_size})"
    row_numbers = sequence(
        greatest(col("_last") - col(weight_col), col("_share") * chunk_size) + 1,
        least("_last", (col("_share") + 1) * chunk_size),
    )
    return (
        partitioner.locate(df)
        .withColumn("_last", last_number)
        .withColumn(
            "_last",
            validated_last_number.otherwise(raise_error(_COUNT_MISMATCH_MESSAGE)),
        )
        .withColumn("_share", explode(expr(chunk_ids_sql)))
        .repartitionById(offsets[-1] // chunk_size + 1, col("_share").cast("int"))
        .sortWithinPartitions("_last")
        .select(explode(row_numbers).alias(name), *df.drop(weight_col).columns)
    )


def _number_within_partitions(
    partitioned_df: DataFrame,
    partitioner: RangePartitioner,
    range_counts_df: DataFrame,
    name: str,
    start: int,
) -> DataFrame:
    """Sort and number each partition, offset by the per-range row counts in ``range_counts_df``."""
    row_offset = monotonically_increasing_id().bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    sorted_df = partitioned_df.sortWithinPartitions(
        *map(asc_nulls_last, partitioner.order)
    )
    row_number = col(name) + start
    if len(partitioner) > 1:
        counts_by_range = dict(range_counts_df.collect())
        range_sizes = (
            counts_by_range.get(index, 0) for index in range(len(partitioner))
        )
        range_starts = array_literal(
            list(accumulate(range_sizes, initial=start)), "long"
        )
        range_id = col(RANGE_COLUMN)
        row_number = range_starts[range_id] + col(name)
        is_valid = (range_id == spark_partition_id()) & (
            row_number < range_starts[range_id + 1]
        )
        row_number = when(is_valid, row_number).otherwise(
            raise_error(_COUNT_MISMATCH_MESSAGE)
        )
    return (
        sorted_df.select(row_offset.alias(name), "*")
        .withColumn(name, row_number)
        .drop(RANGE_COLUMN)
    )
