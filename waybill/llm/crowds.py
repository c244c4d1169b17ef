"""Refine buckets for texts that share a template, such as forms, but are not near-duplicates.

Hash-partitioning shingles cannot separate these texts: they have no rare shingles, and the few
shingles of a field are spread over several partitions. Shingles are therefore regrouped by the
texts that contain them. Co-occurring shingles, such as those of a field or template, form a *part*.

Parts are ordered by ascending document frequency. The parts that two texts share follow this order,
and shingles in skipped parts cannot count towards their overlap. Each text enumerates the subsets
of parts that can still meet the similarity threshold, and each subset becomes a bucket key. Subsets
are extended by one part per iteration, and only where that reduces candidate pairs. This is correct
for any partitioning and stopping point: both affect how many pairs are compared, but never which
matches are found.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    pmod,
    posexplode,
    reverse,
    when,
    xxhash64,
)

from waybill.llm import arrays
from waybill.llm.batches import configure_workers
from waybill.operators.joins import join_lookup
from waybill.runtime import materialize

# Shingles share a part if their posting lists agree on this many MinHashes, which typos rarely alter.
NUM_POSTING_HASHES = 3
# Texts are hash-partitioned into blocks of about this many shingles to bound task memory.
SHINGLES_PER_BLOCK = 250_000
# Try splitting a bucket if it exceeds this many candidate pairs per row the split would produce.
PAIRS_PER_ROW = 8
# Accept the split if at most this fraction of the candidate pairs remains.
REMAINING_SHARE = 0.75

_PARTS_SCHEMA = "text_id bigint, parts array<struct<next: int, part: bigint, weight: bigint, onward: bigint>>"


def refine_buckets(texts: DataFrame, min_percent: int) -> DataFrame:
    """Assign texts to buckets so that similar texts from different groups share a bucket.

    ``texts`` has one row per ``text_id``, with its ``group`` and distinct ``shingles``, and is read
    several times. Returns ``bucket``, ``text_id`` and ``group``, omitting texts that cannot have a
    match. Each iteration removes at least a fixed fraction of the candidate pairs in the buckets it
    splits, so the iteration count is logarithmic in the number of texts sharing a template.
    """
    parts = materialize(_build_ordered_parts(texts))
    initial_cols = dict.fromkeys(("bucket", "kept", "smallest"), lit(0).cast("long"))
    subsets = texts.select(
        "text_id", "group", F.size("shingles").cast("long").alias("size")
    )
    subsets = subsets.withColumns({**initial_cols, "at": lit(1)})
    subsets = materialize(_extend_subsets(subsets, parts, min_percent))
    buckets = materialize(_find_candidate_buckets(subsets, min_percent))

    def get_members(selected_buckets: DataFrame) -> DataFrame:
        members = join_lookup(
            subsets, selected_buckets.select("bucket", "smallest"), "bucket", "inner"
        )
        return members.filter(
            _meets_min_overlap(col("reach"), col("smallest"), min_percent)
        )

    finalized_dfs = []
    while not (
        oversized_buckets := buckets.filter(col("pairs") > PAIRS_PER_ROW * col("rows"))
    ).isEmpty():
        extended_subsets = _extend_subsets(
            get_members(oversized_buckets), parts, min_percent
        )
        child_buckets = materialize(
            _find_candidate_buckets(extended_subsets, min_percent)
        )
        pairs_after_split = child_buckets.groupBy(col("parent").alias("bucket")).agg(
            F.sum("pairs").alias("after")
        )
        should_split = coalesce("after", lit(0)) <= REMAINING_SHARE * col("pairs")
        split_buckets = materialize(
            oversized_buckets.join(pairs_after_split, "bucket", "left").filter(
                should_split
            )
        )
        finalized_dfs.append(get_members(buckets.join(split_buckets, "bucket", "anti")))
        subsets = materialize(
            _extend_subsets(get_members(split_buckets), parts, min_percent)
        )
        parents = split_buckets.select(col("bucket").alias("parent"))
        buckets = materialize(join_lookup(child_buckets, parents, "parent", "inner"))
    assignments = reduce(DataFrame.unionByName, finalized_dfs, get_members(buckets))
    return assignments.select("bucket", "text_id", "group")


def _build_ordered_parts(texts: DataFrame) -> DataFrame:
    """Build the ordered ``parts`` for each ``text_id``, excluding shingles unique to one text.

    For each part, ``weight`` is the text's shingle count in it, ``onward`` is the suffix sum of
    weights including its own, and ``next`` is the position of the next part. The list ends with a
    zero-weight sentinel that points to itself.

    Each distinct shingle is looked up once per block, however many of the block's texts contain it.
    """
    num_blocks = (
        texts.agg(F.sum(F.size("shingles"))).first()[0] or 0
    ) // SHINGLES_PER_BLOCK + 1
    blocked_texts = texts.select(
        "text_id", "shingles", pmod(F.hash("text_id"), num_blocks).alias("block")
    )
    hashes = {
        f"hash{seed}": xxhash64("text_id", lit(seed))
        for seed in range(NUM_POSTING_HASHES)
    }
    min_hashes = (F.min(value).alias(name) for name, value in hashes.items())
    shingle_stats = materialize(
        blocked_texts.select("text_id", "block", explode("shingles").alias("shingle"))
        .groupBy("shingle", "block")
        .agg(count("*").alias("texts"), *min_hashes)
    )
    log_frequency = floor(log2(F.sum("texts")))
    shared_shingles = materialize(
        shingle_stats.groupBy("shingle")
        .agg(
            log_frequency.alias("level"),
            xxhash64(log_frequency, *map(F.min, hashes)).alias("part"),
        )
        .filter(col("level") > 0)
    )
    vocabulary = join_lookup(
        shingle_stats.select("shingle", "block"), shared_shingles, "shingle", "inner"
    )
    configure_workers(texts.sparkSession)
    by_block = blocked_texts.groupBy("block").cogroup(vocabulary.groupBy("block"))
    return by_block.applyInArrow(_compute_part_weights, _PARTS_SCHEMA)


def _compute_part_weights(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Compute ordered, weighted parts for a block's texts from its shingle-to-part mapping."""
    vocabulary = vocabulary.sort_by([("level", "ascending"), ("part", "ascending")])
    shingles = texts["shingles"].combine_chunks()
    vocab_indices = (
        pc.index_in(shingles.flatten(), vocabulary["shingle"]).fill_null(-1).to_numpy()
    )
    text_ids = np.repeat(
        texts["text_id"].to_numpy(), shingles.value_lengths().to_numpy()
    )
    order = np.lexsort((vocab_indices, text_ids))
    order = order[vocab_indices[order] >= 0]
    text_ids, parts = (
        text_ids[order],
        vocabulary["part"].to_numpy()[vocab_indices[order]],
    )

    run_starts = np.flatnonzero(arrays.run_start_mask(text_ids, parts))
    unique_ids, part_counts = np.unique(text_ids[run_starts], return_counts=True)
    parts, weights = (
        np.insert(values, np.cumsum(part_counts), 0)
        for values in (parts[run_starts], np.diff(run_starts, append=len(text_ids)))
    )
    offsets = arrays.sizes_to_offsets(part_counts + 1)
    prefix_sums = arrays.sizes_to_offsets(weights)
    parts_batch = pa.record_batch(
        {
            "next": (arrays.list_element_positions(offsets) + 1 + (weights > 0)).astype(
                np.int32
            ),
            "part": parts,
            "weight": weights,
            "onward": np.repeat(prefix_sums[offsets[1:]], part_counts + 1)
            - prefix_sums[:-1],
        }
    )
    return pa.table(
        {
            "text_id": unique_ids,
            "parts": arrays.to_list_array(offsets, parts_batch.to_struct_array()),
        }
    )


def _extend_subsets(
    subsets: DataFrame, parts: DataFrame, min_percent: int
) -> DataFrame:
    """Extend each subset with every part that could be the next one shared with a matching text.

    ``kept`` is the text's shingle count in the subset's parts, and ``reach`` is an upper bound on
    the overlap. ``choices`` estimates how many rows a further extension would produce.
    """

    def can_meet_overlap(part: Column) -> Column:
        return _meets_min_overlap(
            col("kept") + part["onward"], col("smallest"), min_percent
        )

    candidate_parts = F.filter(
        F.slice("parts", "at", F.size("parts")), can_meet_overlap
    )
    exploded_parts = posexplode(reverse(candidate_parts)).alias("spare", "chosen")
    return (
        subsets.join(parts, "text_id")
        .select("text_id", "group", "size", "bucket", "kept", exploded_parts)
        .select(
            *("text_id", "group", "size"),
            col("bucket").alias("parent"),
            xxhash64("bucket", "chosen.part").alias("bucket"),
            col("chosen.next").alias("at"),
            (col("kept") + col("chosen.onward")).alias("reach"),
            (col("kept") + col("chosen.weight")).alias("kept"),
            (col("spare") + 1).alias("choices"),
        )
    )


def _find_candidate_buckets(subsets: DataFrame, min_percent: int) -> DataFrame:
    """Return buckets that may contain a cross-group match, with estimated candidate ``pairs``.

    The smaller text in a match also meets the overlap threshold for a text of its own size, so the
    ``smallest`` member that passes this check is a lower bound on the size of any matching text.
    """
    size = col("size")
    member_count = F.sum("members").cast("double")
    return (
        subsets.groupBy("parent", "bucket", "group")
        .agg(
            count("*").alias("members"),
            F.sum("choices").alias("rows"),
            F.min(
                when(_meets_min_overlap(col("reach"), size, min_percent), size)
            ).alias("smallest"),
        )
        .groupBy("parent", "bucket")
        .agg(
            (member_count * (member_count - F.max("members"))).alias("pairs"),
            F.sum("rows").alias("rows"),
            F.min("smallest").alias("smallest"),
        )
        .filter((col("pairs") > 0) & isnotnull("smallest"))
    )


def _meets_min_overlap(
    overlap: Column, min_other_size: Column, min_percent: int
) -> Column:
    """Check whether ``overlap`` shared shingles can reach ``min_percent`` Jaccard similarity.

    The row's text has ``size`` shingles and the other text has at least ``min_other_size``.
    """
    size = col("size")
    return (100 * overlap >= min_percent * size) & (
        (100 + min_percent) * overlap >= min_percent * (size + min_other_size)
    )
