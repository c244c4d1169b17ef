"""Range partitioning with bounds that are stable across Spark actions.

``repartitionByRange`` resamples its bounds on every execution, so partition statistics from one
action are not valid for the next. Here the bounds are sampled once and embedded in the plan as
literals. A row's range then depends only on its key, even when a failed task is retried.
"""

import operator
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from waybill.operators.joins import is_estimated_broadcastable
from waybill.runtime import materialize, shuffle_partitions

RANGE_COLUMN = "_range"
ROWS_PER_RANGE = 500_000
MIN_RANGES = 8
SAMPLES_PER_RANGE = 100

_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class RangePartitioner:
    """Partition by ``order``, ascending with nulls last, into ranges that split ``census`` evenly.

    Only the key columns of ``census`` are read, and one key per range is collected. A table that is
    estimated to be small gets a single range and is not scanned. The bounds affect partitioning,
    never the sort order, so any table with a similar key distribution can be used.
    """

    def __init__(self, census: DataFrame, order: Sequence[str]):
        self.order = list(order)
        keys = census.select(*order)
        sampled_bounds = (
            [] if is_estimated_broadcastable(keys) else self._draw_bounds(keys)
        )
        self._bounds = [row.bound for row in sampled_bounds]
        bound_counts = Counter(row.fingerprint for row in sampled_bounds)
        self._floods = [
            key_hash for key_hash, count in bound_counts.items() if count > 1
        ]

    def __len__(self) -> int:
        return len(self._bounds) + 1

    def place(self, df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add ``RANGE_COLUMN`` consistently to ``df`` and ``keys``, which has one key per row of ``df``.

        Rows of a hot key that spans several ranges are assigned to those ranges at random. Such rows
        are indistinguishable by key, so they are materialized to keep their assignments stable.
        """
        keys = keys.select(*self.order)
        if not self._floods:
            return self._search(df, RANGE_COLUMN), self._search(keys, RANGE_COLUMN)

        is_hot_key = xxhash64(*self.order).isin(self._floods)
        spans_df = self._search(
            self._search(df.filter(is_hot_key), "_first"), "_last", operator.ge
        )
        random_range = F.expr("_first + CAST(rand() * (_last - _first + 1) AS int)")
        hot_df = materialize(
            spans_df.select(*df.columns, random_range.alias(RANGE_COLUMN))
        ).fillna(0, RANGE_COLUMN)
        return tuple(
            self._search(input_df.filter(~is_hot_key), RANGE_COLUMN).union(
                hot_df.select(*input_df.columns, RANGE_COLUMN)
            )
            for input_df in (df, keys)
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``RANGE_COLUMN`` to ``df``, assigning rows with the same key to the same range."""
        return self._search(df, RANGE_COLUMN)

    def shuffle(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition so that each row's partition ID equals its range ID."""
        return assigned_df.repartitionById(len(self), RANGE_COLUMN)

    def _sort_key(self) -> Column:
        return struct(
            *(
                expr.alias(f"{prefix}{index}")
                for index, name in enumerate(self.order)
                for prefix, expr in (("absent", isnull(name)), ("value", col(name)))
            )
        )

    def _draw_bounds(self, keys: DataFrame) -> list[Row]:
        row_count = keys.count()
        target_ranges = max(MIN_RANGES, row_count // ROWS_PER_RANGE)
        num_ranges = min(
            target_ranges, shuffle_partitions(keys.sparkSession), row_count
        )
        if num_ranges < 2:
            return []
        step = min(SAMPLES_PER_RANGE, row_count // num_ranges)
        return (
            keys.sample(step * num_ranges / row_count, seed=0)
            .repartition(1)
            .sortWithinPartitions(self._sort_key())
            .select(
                to_json(self._sort_key(), _MICROSECOND_TIMESTAMP_FORMATS).alias(
                    "bound"
                ),
                xxhash64(*self.order).alias("fingerprint"),
                (monotonically_increasing_id() + 1).alias("place"),
            )
            .filter((col("place") % step == 0) & (col("place") < step * num_ranges))
            .collect()
        )

    def _search(
        self, df: DataFrame, name: str, compare: Callable = operator.gt
    ) -> DataFrame:
        """Add column ``name`` with the number of bounds for which ``compare(key, bound)`` is true.

        Uses a binary search with one projection per step.
        """
        df = df.withColumns({"_key": self._sort_key(), name: lit(0)})
        for level in reversed(range(len(self._bounds).bit_length())):
            midpoints = ",".join(self._bounds[2**level - 1 :: 2 ** (level + 1)])
            array_type = ArrayType(df.schema["_key"].dataType)
            midpoint = get(
                from_json(
                    lit(f"[{midpoints}]"), array_type, _MICROSECOND_TIMESTAMP_FORMATS
                ),
                col(name),
            )
            in_upper_half = when(compare(col("_key"), midpoint), 1).otherwise(0)
            df = df.withColumn(name, 2 * col(name) + in_upper_half)
        return df.drop("_key")
