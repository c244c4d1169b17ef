"""Tests that gap-free row numbering matches a plain sort and uses scalable physical plans."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count_if, expr, raise_error, when

from tests.support import (
    make_df,
    sort_rows,
    largest_partition_share,
    get_physical_plan,
    rows_scanned,
    collect_tuples,
    disable_broadcast_joins,
)
from waybill.operators import numbering, ranges
from waybill.operators.numbering import (
    number_weighted_rows,
    number_matching_rows,
    number_rows,
)
from waybill.runtime import session_settings

# These timestamps fall in a daylight saving time gap in the session time zone.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=n) for n in range(40)
]


def test_row_numbers_are_contiguous_across_ranges(spark):
    rng = random.Random(0)
    values = [
        (rng.choice([None, 7, rng.getrandbits(63)]), b) for b in [None, 1, 2] * 300
    ]
    df = make_df(spark, "a bigint, b bigint", values).repartition(5)
    with disable_broadcast_joins(spark):
        actual = collect_tuples(number_rows(df, ["a", "b"], "n", start=0))
    expected = [(n, *value) for n, value in enumerate(sort_rows(values))]
    assert actual == expected


@pytest.mark.parametrize(
    "kind, values",
    [
        ("timestamp_ntz", TIMESTAMPS),
        (
            "string",
            ["", " ", '"', "\\", "a\n", "é", "🛵", "null", *map(str, range(32))],
        ),
        (
            "double",
            [float("-inf"), 1e-300, float("inf"), *(n / 7 for n in range(1, 38))],
        ),
        ("bigint", [-(2**63), 2**63 - 1, *range(2**53, 2**53 + 38)]),
    ],
)
def test_numbering_sorts_each_key_type_and_splits_hot_keys(spark, kind, values):
    keys = [(value,) for value in [*values, None] * 10 + [values[2]] * 400]
    with disable_broadcast_joins(spark):
        numbered_df = number_rows(make_df(spark, f"a {kind}", keys), ["a"], "n")
        assert collect_tuples(numbered_df) == [
            (n, *key) for n, key in enumerate(sort_rows(keys), 1)
        ]
        assert largest_partition_share(numbered_df) < 0.3


def test_single_key_is_split_across_partitions_without_losing_rows(spark):
    single_key_df = spark.range(0, 8000, numPartitions=1).withColumn("a", col("id") * 0)
    with disable_broadcast_joins(spark):
        numbered_df = number_rows(single_key_df, ["a"], "n", start=0)
        assert largest_partition_share(numbered_df) < 0.3
        row_numbers, ids, _ = zip(*collect_tuples(numbered_df))
    assert list(row_numbers) == sorted(ids) == list(range(8000))


def test_range_bounds_and_sizes_use_only_key_columns(spark):
    failing_col = when(col("id") < 0, "text").otherwise(raise_error("Not a key"))
    with disable_broadcast_joins(spark):
        numbered_df = number_rows(
            spark.range(5000).withColumn("text", failing_col), ["id"], "n", 0
        )
        plan = get_physical_plan(numbered_df)
        assert numbered_df.filter("n = id").count() == 5000
    assert "ExistingRDD" not in plan and plan.count("Exchange") == 1


def test_small_table_is_numbered_lazily(spark):
    with rows_scanned(spark) as stages:
        numbered_df = number_rows(spark.range(100, 0, -1), ["id"], "n")
    assert not stages and collect_tuples(numbered_df) == [(n, n) for n in range(1, 101)]


@pytest.mark.parametrize("size", [0, 1, 2, 9])
def test_fewer_rows_than_ranges(spark, size):
    with disable_broadcast_joins(spark):
        numbered_df = number_rows(spark.range(size), ["id"], "n", start=0)
        assert collect_tuples(numbered_df) == [(n, n) for n in range(size)]


def test_unrepresentative_key_sample_does_not_change_row_numbers(spark):
    df = spark.range(0, 900, 3)
    sample_df = spark.range(500, 2000)
    with disable_broadcast_joins(spark):
        numbered_df = number_rows(df, ["id"], "n", start=0, census=sample_df)
        assert collect_tuples(numbered_df) == list(enumerate(range(0, 900, 3)))


def test_row_count_mismatch_raises(spark):
    with disable_broadcast_joins(spark), pytest.raises(
        SparkRuntimeException, match="were counted"
    ):
        number_rows(
            spark.range(900), ["id"], "n", keys=spark.range(0, 900, 2)
        ).collect()


def test_range_assignment_is_correct_with_thousands_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 10)
    df = spark.range(200_000)
    with disable_broadcast_joins(spark), session_settings(
        spark, {"spark.sql.shuffle.partitions": "20000"}
    ):
        partitioner = ranges.RangePartitioner(df, ["id"])
        assigned_df, _ = partitioner.place(df, df)
        (mismatches,) = assigned_df.agg(
            count_if(expr(f"{ranges.RANGE_COLUMN} != id DIV 10"))
        ).first()
    assert (len(partitioner), mismatches) == (20_000, 0)


def test_number_matching_rows_filters_without_hash_shuffle(spark):
    rng = random.Random(0)
    values = [
        (rng.choice([None, 1, 2]), rng.choice([None, 7, 7, n % 50]))
        for n in range(3000)
    ]
    df = make_df(spark, "b bigint, a bigint", values)
    lookup_df = make_df(spark, "a bigint", [(a,) for a in [None, 7, *range(1, 99, 2)]])
    matched_rows = sort_rows((a, b) for b, a in values if a and a % 2)
    expected = [(n, b, a) for n, (a, b) in enumerate(matched_rows, 1)]

    assert (
        collect_tuples(number_matching_rows(df, lookup_df, ["a", "b"], "n")) == expected
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered_df = number_matching_rows(df, lookup_df, ["a", "b"], "n")
        assert collect_tuples(numbered_df) == expected
        assert "hashpartitioning" not in get_physical_plan(numbered_df)


def test_weighted_rows_are_expanded_numbered_and_evenly_partitioned(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 100)
    counts = [(None, 3), (7, 700), (7, 100), *((key, key % 4 + 1) for key in range(60))]
    expanded = sort_rows((key,) for key, copies in counts for _ in range(copies))
    with disable_broadcast_joins(spark):
        df = make_df(spark, "a bigint, copies bigint", counts)
        numbered_df = number_weighted_rows(df, ["a"], "n", "copies")
        assert collect_tuples(numbered_df) == [
            (n, *key) for n, key in enumerate(expanded, 1)
        ]
        assert largest_partition_share(numbered_df) == 100 / len(expanded)
        with pytest.raises(SparkRuntimeException, match="were counted"):
            number_weighted_rows(
                df, ["a"], "n", "copies", keys=df.filter("a != 7")
            ).collect()
