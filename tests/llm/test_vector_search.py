"""Test branch-and-bound vector search against brute-force scoring."""

import math

import numpy as np
import pytest

from tests.llm.corpora import stored, table
from waybill.llm import vector_search
from waybill.llm.queries import nearest_vectors
from waybill.llm.vector_search import ColumnarVectorBlock, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows: list[tuple], is_query, k: int) -> list[tuple]:
    valid_vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in valid_vectors if is_query(vec_id)
    }.items():
        scores = [
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in valid_vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


@pytest.mark.parametrize("blocks", [{}, {"block_values": 700}])
def test_results_are_exact_with_ties_and_many_duplicates(spark, blocks):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(2000, 19)) * 2) / 4
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(2000).tolist(), vectors.tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 7, **blocks
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        rows, lambda vec_id: vec_id % 50 == 0, 7
    )


def searched(vectors: np.ndarray) -> tuple[list, float]:
    """Query every 100th vector and return the results and the fraction of products computed."""
    ids = np.arange(len(vectors))
    block = ColumnarVectorBlock(ids, vectors)
    results = np.hstack([*block.search(ids[::100], vectors[::100], 10)])
    return results.tolist(), block.products / (len(ids[::100]) * vectors.size)


def test_pruning_reduces_multiplications_without_changing_results(
    larger_sample, monkeypatch
):
    embeddings = np.array(
        [row["embedding"] for row in stored(larger_sample, "embeddings")]
    )
    gaussian = np.random.default_rng(0).normal(size=(10_000, 64)) / 8
    skewed = gaussian * np.random.default_rng(1).lognormal(size=(10_000, 1))
    datasets = [np.floor(1024 * vectors) for vectors in (embeddings, gaussian, skewed)]
    results, computed_fractions = zip(*map(searched, datasets))
    assert np.less(computed_fractions, [0.7, 0.5, 0.05]).all()

    monkeypatch.setattr(
        vector_search, "upper_bounds", lambda scores, *_: scores + np.inf
    )
    unpruned, computed_fractions = zip(*map(searched, datasets))
    assert unpruned == results and min(computed_fractions) > 0.99


def test_handles_edge_case_vectors_column_collisions_and_empty_inputs(spark):
    vectors = [
        [1.0, -0.0001],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 0.0],
        [],
        [0.5],
        [0.25, 0.25, 9.0],
        [1e7 + 0.5, 3e5 + 0.001],
        [3e5 + 0.001, -7.0],
        [1e30, 1.0],
    ]
    rows = [*enumerate(vectors), (None, [1.0, 1.0]), (6, [0.5])]
    df = table(spark, f"{VECTORS_SCHEMA}, score string, row int", rows)
    assert sorted(top_inner_products(df, df).collect()) == brute_force_top_k(
        rows, lambda _: True, 10
    )
    assert sorted(top_inner_products(df, df, 2).collect()) == brute_force_top_k(
        rows, lambda _: True, 2
    )
    assert top_inner_products(df, df.limit(0)).isEmpty()
    assert top_inner_products(df.limit(0), df).isEmpty()


def test_matches_brute_force_on_sample_corpus(spark, sample):
    rows = [(row["vec_id"], row["embedding"]) for row in stored(sample, "embeddings")]
    expected = brute_force_top_k(rows, lambda vec_id: vec_id % 100 == 0, 10)
    assert sorted(nearest_vectors(spark, sample).collect()) == expected
