"""Skew-aware joins for data where one key holds a large share of the rows."""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from waybill.runtime import jvm_class, shuffle_partitions

CENSUS_FRACTION = 0.01
# Fewer rows do not justify the overhead of a task, so smaller keys are never salted.
MIN_ROWS_PER_SALT = 10_000
FIELD_BYTES = 8
# A hash table cannot spill, so limit the build side's stored bytes per partition.
MAX_HASH_JOIN_BYTES = 8 * 2**20


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold, without a scan."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return int(plan.stats().sizeInBytes()) <= _get_broadcast_threshold(
        df
    ) and not _has_generator(df)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether what would be sent of a table is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark sizes a join as the product of its sides, and an exploded table as its input. So where
    such a table is made of small inputs, its rows are measured, up to the first that is too many.
    """
    if is_estimated_broadcastable(df):
        return True
    threshold = _get_broadcast_threshold(df)
    if any(size > threshold for size in _estimate_input_bytes(df)):
        return False
    row_bytes = sum(map(_estimate_field_bytes, df.schema), lit(0))
    row_limit = threshold // (FIELD_BYTES * len(df.columns)) + 1
    row_sizes_df = df.select(row_bytes.alias("size")).limit(row_limit)
    return (row_sizes_df.agg(F.sum("size")).first()[0] or 0) <= threshold


def hint_hash_join(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Add a shuffle hash join hint to a table with unique keys, to avoid sorting both sides.

    The hint is skipped if the table may be broadcast, or is too large for its partitions. Size is
    estimated from its inputs, or from those of ``like``, a simpler DataFrame of similar size.
    """
    like = df if like is None else like
    input_sizes = _estimate_input_bytes(like)
    max_bytes = MAX_HASH_JOIN_BYTES * shuffle_partitions(df.sparkSession)
    may_broadcast = max(input_sizes) <= _get_broadcast_threshold(
        like
    ) or is_estimated_broadcastable(like)
    if may_broadcast or sum(input_sizes) > max_bytes or _has_generator(like):
        return df
    return df.hint("shuffle_hash")


def _estimate_input_bytes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]


def _has_generator(df: DataFrame) -> bool:
    patterns = jvm_class(
        df.sparkSession, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return df._jdf.queryExecution().optimizedPlan().containsPattern(patterns.GENERATE())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_field_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, AtomicType) and not isinstance(
        data_type, (StringType, BinaryType)
    ):
        return lit(FIELD_BYTES)
    return FIELD_BYTES + coalesce(octet_length(col(field.name).cast("string")), lit(0))


class HotKeys:
    """Lazily detect the skewed join keys that would overload a task.

    A key is hot if it has more rows than an average shuffle partition, so there are fewer hot keys
    than partitions. The counts only affect partitioning, never the join result, so a sample is
    enough.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self._rows = df
        self._keys = keys

    def _fingerprint(self) -> Column:
        """Hash the join key, cast to the sampled table's types so that both join sides agree."""
        dtypes = dict(self._rows.dtypes)
        return xxhash64(*(col(key).try_cast(dtypes[key]) for key in self._keys))

    @cached_property
    def salts(self) -> dict[int, int]:
        """Map each hot key's hash to its number of salt buckets, a power of two."""
        num_partitions = shuffle_partitions(self._rows.sparkSession)
        sample_df = self._rows.select(*self._keys).sample(CENSUS_FRACTION, seed=0)
        counts_df = (
            sample_df.select(self._fingerprint().alias("key")).rollup("key").count()
        )
        top_counts = dict(
            counts_df.orderBy(desc("count"), "key").limit(num_partitions + 1).collect()
        )
        skew_threshold = max(
            top_counts.pop(None, 0) / num_partitions,
            MIN_ROWS_PER_SALT * CENSUS_FRACTION,
        )
        return {
            key_hash: 2 ** math.ceil(math.log2(count / skew_threshold))
            for key_hash, count in top_counts.items()
            if count > skew_threshold
        }

    def spread(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        bucket_count = lit(1)
        for num_buckets in sorted(set(self.salts.values())):
            key_hashes = [
                key_hash
                for key_hash, key_buckets in self.salts.items()
                if key_buckets == num_buckets
            ]
            bucket_count = when(
                self._fingerprint().isin(key_hashes), num_buckets
            ).otherwise(bucket_count)
        return bucket_count


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    by_hash: bool = False,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with unique keys (``left``, ``inner`` or ``semi``).

    A small lookup table is broadcast. Otherwise each hot key is salted across as many tasks as it
    needs, and only those keys' lookup rows are replicated: fewer than two for each partition.
    Detecting hot keys recomputes ``df``, so pass ``hot`` to detect them on a cheaper DataFrame.
    Filter ``df`` before the lookup, since Spark cannot push predicates down past the salt.
    ``by_hash`` suits a narrow lookup table; see :func:`hint_hash_join`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    lookup_df = hint_hash_join(lookup_df) if by_hash else lookup_df
    hot = hot or HotKeys(df, *join_keys)
    if not hot.salts:
        return df.join(lookup_df, join_keys, how)

    # Salt by input partition ID: it splits identical rows and, unlike a random salt,
    # gives every row the same value when a task is retried.
    salted_df = df.withColumn("_salt", spark_partition_id() % hot.spread())
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), hot.spread() - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def resolve_keys(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    census: DataFrame | None = None,
    by_hash: bool = False,
) -> DataFrame:
    """Left join each of ``dimensions``, a mapping from natural key to dimension table.

    A null or unmatched key yields nulls and never drops the row. If ``df`` is expensive to compute,
    pass a cheaper DataFrame with a similar key distribution as ``census`` for hot key detection.
    """
    census = df if census is None else census
    for natural_key, dimension_df in dimensions.items():
        hot_keys = HotKeys(census, natural_key)
        df = join_lookup(df, dimension_df, natural_key, hot=hot_keys, by_hash=by_hash)
    return df


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join. Each join key column appears once in the result."""

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", struct(*on)).drop(*on)

    joined_df = pack_keys(left_df).join(pack_keys(right_df), "_key", how)
    return joined_df.select("_key.*", "*").drop("_key")


def flag_membership(
    df: DataFrame, other: DataFrame, on: str, **flags: Column
) -> DataFrame:
    """Add a non-null flag per condition, true if any matching row in ``other`` satisfies it.

    ``other`` is aggregated to one row per key first, so multiple matches cause no fan-out.
    """
    flags_df = other.groupBy(on).agg(
        *(bool_or(condition).alias(name) for name, condition in flags.items())
    )
    return df.join(flags_df, on, "left").fillna(False, list(flags))
