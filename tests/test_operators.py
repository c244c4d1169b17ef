"""Tests for generic operators against brute force on small tables with nulls, ties and skew."""

import random
from collections import Counter, defaultdict
from threading import Timer

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, shiftright
from pyspark.sql.types import StructType

from tests.support import (
    make_df,
    sort_rows,
    largest_partition_share,
    get_physical_plan,
    rows_scanned,
    collect_tuples,
    disable_broadcast_joins,
)
from waybill.operators import groups, joins, percentiles, profiling, shaping, windows
from waybill.operators.components import connected_components
from waybill.operators.constraints import (
    Field,
    TableDefinition,
    WriteMetrics,
    count_violations,
)
from waybill.operators.numbering import number_rows
from waybill.runtime import session_settings


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, how):
    df = spark.range(0, 90_000, numPartitions=32).selectExpr(
        "CASE WHEN id % 5 < 3 THEN 7 WHEN id % 5 = 3 THEN id % 3000 END AS k", "id"
    )
    lookup_df = spark.range(2000).selectExpr("CAST(id AS int) AS k", "id * 2 AS v")
    with disable_broadcast_joins(spark):
        plain_df = df.join(lookup_df, "k", how)
        salted_df = joins.join_lookup(df, lookup_df, "k", how)
        assert "Broadcast" not in get_physical_plan(salted_df)
        assert (
            largest_partition_share(salted_df)
            < 0.35
            < 0.6
            <= largest_partition_share(plain_df)
        )
        assert salted_df.toArrow().sort_by("id") == plain_df.toArrow().sort_by("id")


def test_salted_join_and_numbering_recover_from_lost_shuffle_output(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def drop_shuffle_output():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "id"
    )
    timers = [Timer(delay, drop_shuffle_output) for delay in (0.3, 0.6, 0.9)]
    with disable_broadcast_joins(spark):
        for timer in timers:
            timer.start()
        joined_df = joins.join_lookup(df, spark.range(200_000).toDF("k"), "k", "inner")
        numbered_df = number_rows(joined_df, ["id"], "n", start=0)
        for timer in timers:
            timer.join()
        assert numbered_df.count() == numbered_df.filter("n = id").count() == 200_000


def test_only_small_tables_are_broadcast(spark):
    assert joins.is_broadcastable(spark.range(1000))
    assert not joins.is_broadcastable(spark.range(10**9))
    assert not joins.is_broadcastable(
        spark.range(10**9).join(spark.range(10), "id", "left")
    )


def test_broadcast_check_uses_output_size_of_joins_and_explodes(spark):
    small_df = spark.range(100_000).withColumn("k", col("id") % 2)
    assert joins.is_broadcastable(small_df.join(small_df.toDF("id", "other"), "id"))
    assert not joins.is_broadcastable(small_df.join(small_df.toDF("other", "k"), "k"))
    assert not joins.is_broadcastable(
        small_df.select(explode(sequence("k", lit(10_000))))
    )


def test_salt_count_scales_with_key_frequency_relative_to_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "CENSUS_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 1)
    df = spark.range(16_000).selectExpr(
        "if(id < 4000, -1, if(id < 13000, id % 1500, id)) AS k"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        assert Counter(joins.HotKeys(df, "k").salts.values()) == {1024: 1, 2: 1500}
    assert list(joins.HotKeys(df, "k").salts.values()) == [2]


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(
        spark, "a int, b int, x int", [(1, None, 10), (None, None, 11), (None, 1, 12)]
    )
    right_df = make_df(
        spark, "a int, b int, y int", [(1, None, 20), (None, None, 21), (1, 1, 22)]
    )
    assert sort_rows(joins.join_null_safe(left_df, right_df, ["a", "b"], "full")) == [
        (1, 1, None, 22),
        (1, None, 10, 20),
        (None, 1, 12, None),
        (None, None, 11, 21),
    ]


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(0)
    data = [
        (group, t, rng.choice([None, None, rng.randint(-9, 9)]))
        for group, size in ((1, 300), (2, 1), (None, 20))
        for t in rng.sample(range(-500, 500), size)
    ]
    value_col = col("v")
    actual_df = windows.with_running_aggregates(
        make_df(spark, "g int, t int, v bigint", data),
        by=["g"],
        order="t",
        block=shiftright("t", 3),
        total=windows.sum_before(value_col),
        high=windows.max_before(value_col),
        low=windows.min_after(value_col),
    )

    expected = []
    for group, t, v in data:
        series = [(ts, x) for g, ts, x in data if g == group and x is not None]
        before = [x for ts, x in series if ts < t]
        after = [x for ts, x in series if ts > t]
        total = sum(before) if before else None
        expected.append(
            (group, t, v, total, max(before, default=None), min(after, default=None))
        )
    assert sort_rows(actual_df) == sort_rows(expected)


def test_as_of_join_uses_latest_state_at_or_before_row_time(spark):
    states_df = make_df(
        spark, "g int, t int, v string", [(1, None, "a"), (1, 20, None), (2, 20, "b")]
    )
    df = make_df(
        spark, "g int, t int", [(1, 19), (1, 20), (2, 19), (2, 20), (2, 900), (3, 20)]
    )
    joined_df = windows.join_as_of(
        df, states_df, by=["g"], time="t", block=shiftright("t", 3)
    )
    assert [row[2] for row in sort_rows(joined_df)] == ["a", None, None, "b", "b", None]


def test_percentiles_are_exact_across_block_boundaries(spark):
    rng = random.Random(0)
    samples = {
        1: [5],
        2: [-4097, 10**9],
        3: [3] * 50 + [4096] * 50,
        None: [rng.randint(-(10**6), 10**6) for _ in range(777)],
    }
    df = make_df(
        spark, "g int, v bigint", [(g, v) for g in samples for v in [*samples[g], None]]
    )
    quantiles = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    summary_df = percentiles.summarize_histogram(
        percentiles.build_histogram(df, ["g"], "v"), ["g"], quantiles
    )
    assert {
        row.g: [float(value) for value in row[1:]] for row in summary_df.collect()
    } == {
        g: pytest.approx(
            [len(v), sum(v), min(v), max(v), *np.quantile(v, [*quantiles.values()])]
        )
        for g, v in samples.items()
    }


def test_trim_outliers_drops_only_values_above_upper_fence(spark):
    values = {1: [1, 2, 3, 4, 100], 2: [-100, 2, 3, 4, 7]}
    df = make_df(spark, "g int, v bigint", [(g, v) for g in values for v in values[g]])
    actual = sort_rows(percentiles.trim_outliers(df, ["g"], "v"))
    assert actual == [(g, v, 7.0) for g in values for v in values[g] if v != 100]


def test_first_per_group_returns_first_non_null_value_per_column(spark):
    data = [(1, None, "undated", "only"), (1, 2, "second", None), (1, 1, None, None)]
    df = make_df(spark, "g int, t int, a string, b string", data)
    assert collect_tuples(groups.first_per_group(df, ["g"], ["t"], ["a", "b"])) == [
        (1, "second", "only")
    ]


def test_sorted_list_keeps_duplicates_and_top_rank_keeps_ties(spark):
    df = make_df(
        spark, "g int, v int", [(1, 9), (1, 2), (1, 9), (1, None), (None, 4), (2, None)]
    )
    lists_df = groups.collect_sorted_list(df, ["g"], "v", "all")
    assert sort_rows(lists_df) == [(1, [2, 9, 9]), (None, [4])]
    assert sort_rows(groups.top_rank_per_group(df, ["g"], "v")) == [
        (1, 9),
        (1, 9),
        (None, 4),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1300)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    reachable = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = reachable[a] | reachable[b]
        reachable.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    edges_df = make_df(
        spark, "a bigint, b bigint", [*edges, *edges[:5], (5000, 5000), (1, None)]
    )
    for node, component in connected_components(edges_df).collect():
        actual[component].add(node)
    assert Counter(map(frozenset, actual.values())) == Counter(
        {*map(frozenset, reachable.values())}
    )


def test_conform_to_schema_drops_adds_reorders_and_casts_columns(spark):
    df = make_df(spark, "extra int, b string, a int", [(0, "5", 1)]).withColumnRenamed(
        "b", "b.c"
    )
    conformed_df = shaping.conform_to_schema(
        df, StructType.fromDDL("a bigint, absent date, `b.c` int")
    )
    assert conformed_df.dtypes == [("a", "bigint"), ("absent", "date"), ("b.c", "int")]
    assert collect_tuples(conformed_df) == [(1, None, 5)]


def test_join_audit_reports_fan_out_from_duplicate_dimension_keys(spark):
    df = make_df(spark, "a int, b int", [(1, 1), (1, 9), (2, 1), (None, None)])
    steps = [
        profiling.LookupStep(
            "first", make_df(spark, "a int", [(1,), (1,), (2,), (None,)]), "a"
        ),
        profiling.LookupStep("second", make_df(spark, "b int", [(1,)] * 3), "b"),
    ]
    audit_df = profiling.audit_lookup_joins(df, steps)
    assert collect_tuples(audit_df) == [(1, "first", 4, 6, 1), (2, "second", 6, 12, 3)]


def test_violations_are_counted_for_each_constraint_type(spark):
    fields = (
        Field("id", "bigint"),
        Field("owner", "bigint", parent="owners"),
        Field("name", "string", required=True, max_length=2),
    )
    data = [(1, 1, "🛵🛵"), (2, None, "ab "), (2, 9, None), (None, 9, ""), (3, 1, None)]
    df = make_df(spark, "id bigint, owner bigint, name string", data)
    owners_df = make_df(spark, "owner bigint", [(1,), (1,), (None,)])
    violations_df = count_violations(
        df, TableDefinition("t", fields), {"owners": owners_df}
    )
    assert sort_rows(violations_df) == [
        ("id", "primary_key", 3),
        ("name", "max_length", 1),
        ("name", "not_null", 2),
        ("owner", "foreign_key", 2),
    ]


@pytest.mark.parametrize(
    "keys, owner, last_keys, proven",
    [
        ([3, 1, 2], 2, {"owners": 2}, True),
        ([], 1, {"owners": 2}, True),
        ([1], None, {}, True),
        ([1, 2, 4], 1, {"owners": 2}, False),
        ([1, 1, 4, 4], 1, {"owners": 2}, False),
        ([1, 2, 2, 2], 1, {"owners": 2}, False),
        ([1, None, -(2**63)], 1, {"owners": 2}, False),
        ([1, 2], 3, {"owners": 2}, False),
        ([1, 2], 0, {"owners": 2}, False),
        ([1, 2], 1, {}, False),
    ],
)
def test_output_is_rescanned_only_if_write_metrics_cannot_validate_keys(
    spark, keys, owner, last_keys, proven
):
    fields = (
        Field("id", "bigint"),
        Field("owner", "bigint", parent="owners"),
        Field("name", "string", required=True, max_length=2),
    )
    definition = TableDefinition("t", fields)
    data = [(key, owner, name) for key, name in zip(keys, ["abc", None, "🛵🛵", None])]
    df = make_df(spark, "id bigint, owner bigint, name string", data).repartition(3)
    tables = {"owners": spark.range(1, 3).toDF("owner")}
    metrics = WriteMetrics(definition, last_keys)
    metrics.watch(df).write.format("noop").mode("overwrite").save()
    with rows_scanned(spark) as stages:
        actual = metrics.violations(df, tables)

    assert (not stages) == proven
    expected = count_violations(df, definition, tables).filter("violations > 0")
    assert sort_rows(actual) == sort_rows(expected)
    summary = metrics.summary()
    assert summary["row_count"] == len(keys)
    assert summary["unresolved_rows"] == sum(None in row[:2] for row in data)
    assert summary["dense"] == (set(keys) == set(range(1, len(keys) + 1)))
