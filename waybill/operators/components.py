"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from waybill.operators.joins import join_lookup, resolve_keys
from waybill.operators.shaping import explode_records
from waybill.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with a ``component``, identified by a representative node.

    ``edges`` has the BIGINT columns ``a`` and ``b``. Each iteration merges every node into the
    lowest-ranked node within two hops and continues on the contracted graph. Ranks are hashes
    reseeded on each iteration, so a path shrinks to about a third regardless of id order, and a
    star collapses immediately. The loop runs until no edges remain, and the iteration count is
    logarithmic in the length of the longest path.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    for seed in count():
        mappings.append(materialize(_find_representatives(edges, seed)))
        edges = _deduplicate_edges(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        components = materialize(
            join_lookup(mapping, final_mapping, "leader").select(
                "node", coalesce("final", "leader").alias("leader")
            )
        )
    return components.withColumnRenamed("leader", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges, and materialize the result."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return materialize(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-ranked node within two hops (``leader``)."""
    endpoints = (col("a"), col("b"))
    adjacency = edges.select(
        explode_records(
            {"node": src, "near": dst} for src in endpoints for dst in endpoints
        )
    )

    def min_by_hash(column: str) -> Column:
        return min_by(column, xxhash64(lit(seed), column)).alias("leader")

    one_hop = (
        adjacency.groupBy("node")
        .agg(min_by_hash("near"))
        .withColumnRenamed("node", "near")
    )
    two_hop = join_lookup(adjacency, one_hop, "near", "inner")
    return two_hop.groupBy("node").agg(min_by_hash("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their representatives."""
    lookups = {
        endpoint: representatives.toDF(endpoint, f"{endpoint}_leader")
        for endpoint in ("a", "b")
    }
    return resolve_keys(edges, lookups).select("a_leader", "b_leader").toDF("a", "b")
