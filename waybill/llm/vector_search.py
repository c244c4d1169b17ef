"""Exact top-k inner-product search using columnar branch and bound.

Queries and candidates are partitioned into blocks, and each pair of blocks is searched
independently. Within a block, candidates are stored in a columnar layout, one row per dimension.
Scores are accumulated a few dimensions at a time, starting with the query's largest-magnitude
components (as in de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data", 2002). The
contribution of the remaining dimensions is bounded by the product of the two residual norms. After
each step, candidates whose upper bound is below the current k-th best score are pruned and the rest
are compacted. Components are quantized to integers, so scores and ties are exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from waybill.llm.batches import configure_workers
from waybill.runtime import materialize, shuffle_partitions

DIMENSION_BLOCKS = 8
# Candidates are scanned in chunks by descending norm. Each sets the pruning threshold for the next.
CHUNK_GROWTH_FACTOR = 3
MAX_CHUNK_SIZE = 16_384
# Relative margin added to squared norms so that rounding errors never prune a valid candidate.
PRUNING_TOLERANCE = 1e-10

# Element types for shuffling vectors, as (SQL type, size in bytes, exclusive magnitude limit).
_VECTOR_ELEMENT_TYPES = (
    ("smallint", 2, 2**15),
    ("int", 4, 2**31),
    ("double", 8, float("inf")),
)
_INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_values: int = 2_000_000,
) -> DataFrame:
    """Return up to ``k`` top candidates per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x``
    is quantized to ``floor(scale * x)``. Results are ranked by descending score, then ascending id,
    and exclude the query's own id. Rows with a null id or vector, or a null or non-finite
    component, are dropped. Shorter vectors are zero-padded, and scores are clamped to the BIGINT
    range. Duplicate candidates are ranked separately, and queries with the same id share a ranking.

    Neither side is broadcast. Each task holds about ``block_values`` candidate components and up to
    four times as many query components. Vectors are shuffled in the narrowest type that fits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    query_vectors, n_query_values, value_bytes = _downcast_vectors(
        _quantize_embeddings(queries, scale, distinct=True)
    )
    candidate_vectors, n_candidate_values, _ = _downcast_vectors(
        _quantize_embeddings(candidates, scale)
    )
    n_candidate_blocks = n_candidate_values // block_values + 1
    # Pruning works best on large candidate blocks, so split the queries to use any idle cores.
    min_query_blocks = spark.sparkContext.defaultParallelism // n_candidate_blocks
    n_query_blocks = max(
        n_query_values * value_bytes // (8 * block_values) + 1, min_query_blocks
    )

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("row"), n_blocks).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def group_by_cell(
        df: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        keyed = df.select(
            "vec_id",
            "vector",
            query_block.alias("down"),
            candidate_block.alias("across"),
        )
        # Cells (block pairs) are small but CPU-heavy, so AQE must not coalesce them by size.
        repartitioned = keyed.repartition(shuffle_partitions(spark), "down", "across")
        return repartitioned.groupBy("down", "across")

    configure_workers(spark)
    local_top_k = (
        group_by_cell(
            query_vectors,
            hash_to_block(n_query_blocks),
            explode_blocks(n_candidate_blocks),
        )
        .cogroup(
            group_by_cell(
                candidate_vectors,
                explode_blocks(n_query_blocks),
                hash_to_block(n_candidate_blocks),
            )
        )
        .applyInArrow(
            lambda left, right: _search_cell(left, right, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _quantize_embeddings(
    df: DataFrame, scale: int, distinct: bool = False
) -> DataFrame:
    """Return the valid rows with an integer-valued ``vector`` and a stable ``row`` id."""
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x * scale) < float("inf"))
    quantized = transform(embedding, lambda x: _floor_as_double(x * scale)).alias(
        "vector"
    )
    valid_df = df.filter(isnotnull("vec_id") & is_finite).select(
        col("vec_id").cast("long"), quantized
    )
    valid_df = valid_df.distinct() if distinct else valid_df
    return materialize(valid_df.withColumn("row", monotonically_increasing_id()))


def _downcast_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Cast vectors to the narrowest element type that fits.

    Return the DataFrame, its component count (plus one per row) and the bytes per component.
    """
    max_abs_expr = F.max(greatest(array_max("vector"), -array_min("vector")))
    n_values, max_abs = (
        stat or 0 for stat in df.agg(F.sum(size("vector") + 1), max_abs_expr).first()
    )
    element_type, value_bytes, _ = next(
        spec for spec in _VECTOR_ELEMENT_TYPES if max_abs < spec[2]
    )
    return (
        df.withColumn("vector", col("vector").cast(f"array<{element_type}>")),
        n_values,
        value_bytes,
    )


def _floor_as_double(value: Column) -> Column:
    """Floor to a double. Spark's ``floor`` returns BIGINT; larger doubles are already integral."""
    return when(F.abs(value) < 2.0**53, floor(value).cast("double")).otherwise(value)


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        vectors = [table["vector"].combine_chunks() for table in (queries, candidates)]
        width = max(
            DIMENSION_BLOCKS,
            *(array.value_lengths().to_numpy().max() for array in vectors),
        )
        block = ColumnarVectorBlock(
            candidates["vec_id"].to_numpy(), _to_matrix(vectors[1], width)
        )
        results += block.search(
            queries["vec_id"].to_numpy(), _to_matrix(vectors[0], width), k
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


class ColumnarVectorBlock:
    """Candidate vectors in a columnar layout, sorted by descending norm.

    ``products`` counts the multiplications performed between query and candidate components.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        sq_norms = np.square(vectors, dtype=float).sum(axis=1)
        order = np.lexsort((ids, -sq_norms))
        self._ids = ids[order]
        self._masses = sq_norms[order]
        self._columns = np.ascontiguousarray(vectors[order].T, float)
        self.products = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield a three-row array per query: its id, its top ``k`` candidate ids and their scores."""
        for query_id, query in zip(ids, queries):
            top_k = self._best(query_id, query.astype(float), k)
            yield np.vstack([np.full(top_k.shape[1], query_id), top_k])

    def _best(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        dim_blocks = np.array_split(np.argsort(-np.abs(query)), DIMENSION_BLOCKS)
        cumulative_sq_norms = np.cumsum(
            [0, *(query[dims] @ query[dims] for dims in dim_blocks)]
        )
        query_residual_norms = np.sqrt(
            cumulative_sq_norms[-1] * (1 + PRUNING_TOLERANCE) - cumulative_sq_norms
        )
        top_k = np.empty((2, 0), np.int64)
        threshold = -np.inf
        start = 0
        while start < len(self._ids):
            end = start + min(CHUNK_GROWTH_FACTOR * max(start, k), MAX_CHUNK_SIZE)
            chunk_idx = start + np.flatnonzero(self._ids[start:end] != query_id)
            active_idx, scores = self._survivors(
                query, dim_blocks, query_residual_norms, chunk_idx, threshold
            )
            top_k = np.hstack(
                [
                    top_k,
                    [
                        self._ids[active_idx],
                        self._as_integers(query, active_idx, scores),
                    ],
                ]
            )
            top_k = top_k[:, np.lexsort((top_k[0], ~top_k[1]))[:k]]
            start = end
            # Scores clamped to the int64 minimum all tie, so that value cannot be used for pruning.
            if top_k.shape[1] == k and top_k[1, -1] > _INT64_INFO.min:
                threshold = float(top_k[1, -1])
        return top_k

    def _survivors(
        self,
        query: np.ndarray,
        dim_blocks: list[np.ndarray],
        query_residual_norms: np.ndarray,
        active_idx: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune ``active_idx`` by upper bound and return the remaining indices and full scores."""
        scores = np.zeros(len(active_idx))
        residual_sq_norms = self._masses[active_idx] * (1 + PRUNING_TOLERANCE)
        for dims, query_residual_norm in zip([*dim_blocks, None], query_residual_norms):
            unpruned = np.flatnonzero(
                ~(
                    upper_bounds(scores, residual_sq_norms, query_residual_norm)
                    < threshold
                )
            )
            active_idx = active_idx[unpruned]
            scores = scores[unpruned]
            residual_sq_norms = residual_sq_norms[unpruned]
            if dims is None or not len(active_idx):
                break
            values = self._columns.take(dims[:, None] * len(self._ids) + active_idx)
            scores += query[dims] @ values
            residual_sq_norms -= np.einsum("dc,dc->c", values, values)
            self.products += values.size
        return active_idx, scores

    def _as_integers(
        self, query: np.ndarray, active_idx: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Convert scores to int64, clamping on overflow.

        Doubles are exact below 2**53, so sums that may be larger are recomputed with Python ints.
        """
        fits_in_double = query @ query * self._masses[active_idx] < 2.0**104
        exact_scores = np.where(fits_in_double, scores, 0).astype(np.int64)
        for i in np.flatnonzero(~fits_in_double):
            pairs = zip(query, self._columns[:, active_idx[i]])
            exact_scores[i] = min(
                max(sum(int(a) * int(b) for a, b in pairs), _INT64_INFO.min),
                _INT64_INFO.max,
            )
        return exact_scores


def upper_bounds(
    partial_scores: np.ndarray,
    residual_sq_norms: np.ndarray,
    query_residual_norm: float,
) -> np.ndarray:
    """Return the Cauchy-Schwarz upper bound on each candidate's final score."""
    return partial_scores + query_residual_norm * np.sqrt(residual_sq_norms)
