"""Test Poisson replication against a reference inverse CDF."""

import math
from collections import Counter
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.llm.corpora import uses_python_udf, table
from tests.support import collect_tuples, disable_broadcast_joins
from waybill.llm.mixing import mix_sources, smoothed_weights


def corpus(spark, n_docs: int, source_expr: str):
    return spark.range(n_docs).selectExpr(
        "id AS doc_id", "'' AS text", f"{source_expr} AS source"
    )


def poisson_quantile(probability: float, rate: float) -> int:
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if cdf > probability:
            return k


def test_copy_counts_match_poisson_quantiles_of_id_hashes(spark):
    docs = corpus(
        spark, 4002, "CASE WHEN id < 2 THEN 'tiny' WHEN id < 3002 THEN 'hot' END"
    )
    with disable_broadcast_joins(spark):
        mixed_df = mix_sources(
            docs, {"tiny": 2, "hot": 1, None: 1, "absent": 9}, epochs=2, seed=7
        )
        rows = mixed_df.collect()
    assert not uses_python_udf(mixed_df)

    rates = {"tiny": 4002 / 2, "hot": 2001 / 3000, None: 2001 / 1000}
    hashed_rows = docs.select("doc_id", "source", xxhash64(lit(7), "doc_id")).collect()
    expected = [
        (doc_id, copy_index)
        for doc_id, source, id_hash in hashed_rows
        for copy_index in range(
            poisson_quantile((id_hash % 2**64 >> 11) / 2**53, rates[source])
        )
    ]
    assert sorted((row.doc_id, row["copy"]) for row in rows) == expected
    shares = {
        name: n / len(rows) for name, n in Counter(row.source for row in rows).items()
    }
    assert shares == pytest.approx({"tiny": 0.5, "hot": 0.25, None: 0.25}, abs=0.02)

    shuffle_keys = [row.shuffle_key for row in rows]
    assert shuffle_keys == sorted(shuffle_keys)
    assert abs(np.corrcoef(range(len(rows)), [row.doc_id for row in rows])[0, 1]) < 0.05


def test_weights_apply_to_sizes_and_output_is_independent_of_partitioning(spark):
    docs = corpus(spark, 3000, "if(id % 3 = 0, 'long', 'short')")
    size = when(col("source") == "long", 8).when(col("doc_id") > 5, 1)
    weights = smoothed_weights(docs, exponent=0, size=size)
    mixed_df = mix_sources(docs, weights, size=size)
    totals = dict(mixed_df.groupBy("source").agg(F.sum(size)).collect())
    assert totals == pytest.approx({"long": 5000, "short": 5000}, rel=0.1)
    assert collect_tuples(mixed_df) == collect_tuples(
        mix_sources(docs.repartition(5), weights, size=size)
    )


def test_handles_edge_cases_and_column_collisions(spark):
    schema = (
        "doc_id bigint, text string, source string, copy string, row int, `a.b` int"
    )
    rows = [
        (None, None, "a", "old", 1, 2),
        *[(1, "x" * 50_000, "a")] * 2,
        (2, "", "b"),
        (3, "", "c"),
    ]
    docs = table(spark, schema, rows)
    mixed_df = mix_sources(docs, {"a": 1, "b": float("nan"), "c": 0}, epochs=12)
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "source",
        "row",
        "a.b",
        "copy",
        "shuffle_key",
    ]
    copy_counts = Counter((row.doc_id, row["copy"]) for row in mixed_df.collect())
    assert {(doc_id, n) for (doc_id, _), n in copy_counts.items()} == {
        (None, 1),
        (1, 2),
    }
    assert mix_sources(docs.limit(0), smoothed_weights(docs.limit(0))).isEmpty()
