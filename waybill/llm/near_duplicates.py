"""Near-duplicate detection and grouping using an exact Jaccard join on word shingles.

Exact duplicates are collapsed into a single *text* up front. Texts that share a PartEnum signature
form a *bucket*, and every similar pair shares at least one bucket. Texts in oversized buckets are
rebucketed with finer signatures; see :mod:`waybill.llm.crowds`. Candidate pairs are pruned by size
and by bitmaps that give a lower bound on their distance, then verified on their full shingle sets.
The only approximation is that texts and shingles are identified by 64-bit hashes.
"""

from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from waybill.llm import arrays, partenum
from waybill.llm.batches import Batches, count_slots, map_partitions, with_arrow_columns
from waybill.llm.corpus import sanitized_text
from waybill.llm.crowds import refine_buckets
from waybill.llm.expressions import pack_row, total
from waybill.llm.shingles import shingle_sets
from waybill.operators.components import connected_components
from waybill.operators.joins import join_lookup, resolve_keys
from waybill.operators.shaping import explode_records
from waybill.runtime import materialize, release_materialized, shuffle_partitions

SHINGLES_PER_RANGE = 2_000_000
BUCKETING_TASKS_PER_PARTITION = 8
REMEMBERED_TEXTS = 100_000
TEXTS_PER_TILE = 512
# Buckets with more texts than this are oversized and are not expanded into pairs directly.
SMALL_BUCKET_SIZE = 16
BITMAP_WORDS = 16
FILTER_BITS = 1 << 26


class JaccardJoin:
    """Similarity self-join of ``documents`` (``doc_id``, ``text``) on ``width``-word shingles.

    Two documents match if their Jaccard similarity is at least ``min_percent`` percent; see
    :func:`waybill.llm.shingles.shingle_sets`. Texts that are null or have no words never match.
    Every row counts as a document, even if its id is null or duplicated. Other columns are ignored,
    and empty input yields empty output.
    """

    def __init__(self, documents: DataFrame, width: int = 5, min_percent: int = 80):
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and min_percent must be from 1 to 100"
            )
        self._documents = documents
        self._width = width
        self._min_percent = min_percent
        self._texts = documents.select(
            "doc_id", _text_id(), sanitized_text().alias("text")
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per document.

        ``component_id`` is the smallest id in the document's connected component. Pairs already
        known to be connected are skipped, so a large group of near-duplicates costs about one
        comparison per member.
        """
        has_shingles = col("n_shingles") > 0
        return self._grouped().select(
            "doc_id",
            "n_shingles",
            when(has_shingles, col("first.doc_id"))
            .otherwise(col("doc_id"))
            .alias("component_id"),
            when(has_shingles, col("members")).otherwise(1).alias("component_size"),
        )

    def without_duplicates(self) -> DataFrame:
        """Deduplicate to one row per group, choosing the smallest id and keeping all columns."""
        should_keep = (col("n_shingles") == 0) | (_document_key() == col("first"))
        # Flat, non-null join keys let the join reuse the shuffle from dropDuplicates.
        key_exprs = {"unnamed": isnull("doc_id"), "doc_id": coalesce("doc_id", lit(0))}
        join_keys = [*key_exprs, "text_id"]
        retained_keys = (
            self._grouped()
            .filter(should_keep)
            .withColumns(key_exprs)
            .select(*join_keys)
            .distinct()
        )
        rows = self._documents.select(pack_row(), "doc_id", _text_id()).withColumns(
            key_exprs
        )
        return (
            rows.dropDuplicates(join_keys)
            .join(retained_keys, join_keys, "semi")
            .select("row.*")
        )

    def representatives(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative_id``, the smallest id with identical text."""
        members = self._profiles.select("doc_id", "text_id")
        return join_lookup(members, self._copies, "text_id").select(
            "doc_id", "representative_id"
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all matches of distinct texts.

        The ids come from :meth:`representatives`. Unlike :meth:`groups`, the output is quadratic
        in the size of a near-duplicate group.
        """
        ids = self._copies.select("text_id", "representative_id")
        resolved = resolve_keys(
            self._all_links, {end: ids.toDF(end, f"{end}_id") for end in "ab"}
        )
        pair = sort_array(array("a_id", "b_id"))
        return resolved.select(
            pair[0].alias("left_id"), pair[1].alias("right_id"), "similarity"
        )

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, its match count including exact duplicates."""
        edges = self._all_links.select("a", "b")
        symmetric_edges = edges.union(edges.select("b", "a")).toDF("own", "text_id")
        near_counts = join_lookup(symmetric_edges, self._copies, "text_id").select(
            "own", "copies"
        )
        exact_counts = self._copies.select("text_id", col("copies") - 1)
        counts = (
            near_counts.union(exact_counts)
            .toDF("text_id", "links")
            .groupBy("text_id")
            .agg(F.sum("links").alias("links"))
        )
        return join_lookup(self._profiles, counts, "text_id").select(
            "doc_id",
            when(col("n_shingles") > 0, col("links")).otherwise(0).alias("n_links"),
        )

    @cached_property
    def _levels(self) -> Broadcast:
        """Shingle frequency levels, estimated from a fixed-size sketch of the whole corpus."""
        width = self._width
        counts = count_slots(
            self._documents,
            lambda texts: partenum.sketch_slots(shingle_sets(texts, width).values),
            partenum.SKETCH_SLOTS,
        )
        return self._texts.sparkSession.sparkContext.broadcast(
            partenum.frequency_levels(counts)
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        """Per-document set size, bitmaps, signatures and mean frequency level (``typical``)."""
        width = self._width
        min_percent = self._min_percent
        levels = self._levels

        def compute_profiles(texts: pa.Array) -> list:
            sets = shingle_sets(texts, width)
            level_cumsum = arrays.sizes_to_offsets(
                levels.value[partenum.sketch_slots(sets.values)]
            )
            mean_levels = np.diff(level_cumsum[sets.bounds]) / np.maximum(sets.sizes, 1)
            # Sets that would saturate the short bitmap also get a long one (2-4 bits per shingle).
            saturates = sets.sizes > 64 * BITMAP_WORDS
            long_words = np.where(saturates, 2 ** np.frexp(sets.sizes)[1] // 32, 0)
            short_words = np.full(len(long_words), BITMAP_WORDS)
            signatures = _serialize_signatures(
                partenum.signatures(sets, min_percent, levels.value), len(texts)
            )
            return [
                sets.sizes,
                mean_levels,
                *map(sets.parity_bitmaps, (short_words, long_words)),
                signatures,
            ]

        schema = (
            "n_shingles bigint, typical double, short array<bigint>, long array<bigint>, "
            "signatures binary"
        )
        return materialize(
            with_arrow_columns(
                self._texts,
                col("text"),
                compute_profiles,
                schema,
                ["doc_id", "text_id"],
            )
        )

    @cached_property
    def _copies(self) -> DataFrame:
        return self._profiles.groupBy("text_id").agg(
            F.min("doc_id").alias("representative_id"), count("*").alias("copies")
        )

    @cached_property
    def _buckets(self) -> DataFrame:
        """The ``bucket`` and ``text_id`` of all texts that may share a signature.

        Nearly all signatures are unique. They are shuffled in packed arrays by hash range, and the
        unique ones are filtered out by sorting. Only common signatures can be hot keys. These skip
        the filter, so they can be salted across all ranges. The number of ranges scales with the
        corpus so that each fits in memory, and a task processes its ranges sequentially.
        """
        total_shingles = self._profiles.agg(F.sum("n_shingles")).first()[0] or 0
        num_partitions = shuffle_partitions(self._texts.sparkSession)
        num_ranges = max(num_partitions, total_shingles // SHINGLES_PER_RANGE)
        num_tasks = min(num_ranges, BUCKETING_TASKS_PER_PARTITION * num_partitions)

        def pack_batches(batches: Batches) -> Batches:
            return (
                _pack_signatures_by_range(batch, num_ranges)
                for batch in _drop_recent_duplicates(batches)
            )

        signatures = self._profiles.filter(col("n_shingles") > 0).select(
            "text_id", "signatures"
        )
        schema = "range int, signatures array<bigint>, texts array<bigint>"
        packed = map_partitions(signatures, pack_batches, schema)
        by_range = packed.repartitionById(num_tasks, "range").groupBy("range")
        buckets = by_range.applyInArrow(
            _signatures_to_buckets, "bucket bigint, text_id bigint"
        )
        return materialize(buckets.distinct())

    @cached_property
    def _candidates(self) -> DataFrame:
        """One profile per distinct text that appears in a bucket."""
        profiles = self._profiles.drop("doc_id", "signatures").dropDuplicates(
            ["text_id"]
        )
        return materialize(
            profiles.join(self._buckets.select("text_id").distinct(), "text_id", "semi")
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        singleton_groups = self._buckets.withColumn("group", col("text_id"))
        return self._verified(
            self._pairs_across(self._without_crowds(singleton_groups))
        )

    @cached_property
    def _components(self) -> DataFrame:
        """The connected ``component`` of each ``text_id`` that matches another text.

        Each text is first compared with the hub of each of its buckets, the member with the highest
        mean frequency level. This resolves nearly all buckets. In the rest, only texts from
        different components still need to be compared.
        """
        members = join_lookup(
            self._buckets, self._candidates.select("text_id", "typical"), "text_id"
        )
        hub_id = F.max(struct("typical", "text_id"))["text_id"]
        hubs = materialize(members.groupBy("bucket").agg(hub_id.alias("hub")))
        spokes = materialize(
            join_lookup(self._buckets, hubs, "bucket").filter("text_id != hub")
        )
        hub_pairs = spokes.select(
            col("text_id").alias("a"), col("hub").alias("b")
        ).distinct()
        profiled = resolve_keys(
            hub_pairs, {end: self._side(self._candidates, end) for end in "ab"}
        )
        hub_edges = self._verified(profiled.filter(self._plausible()))

        components = connected_components(hub_edges).toDF("text_id", "component")
        grouped = join_lookup(spokes, components, "text_id").select(
            "bucket", "text_id", _group()
        )
        unresolved = self._without_crowds(materialize(grouped))
        extra_edges = self._verified(self._pairs_across(unresolved)).select("a", "b")
        if extra_edges.isEmpty():
            return components
        return connected_components(extra_edges.union(components)).toDF(
            "text_id", "component"
        )

    def _grouped(self) -> DataFrame:
        """Return the profiles with their group's ``first`` document and size (``members``)."""
        profiles = self._profiles.select("doc_id", "text_id", "n_shingles")
        rows = materialize(
            join_lookup(profiles, self._components, "text_id").select(
                *profiles.columns, _group()
            )
        )
        group_stats = rows.groupBy("group").agg(
            F.min(_document_key()).alias("first"), count("*").alias("members")
        )
        return join_lookup(rows, materialize(group_stats), "group")

    def _without_crowds(self, members: DataFrame) -> DataFrame:
        """Return bucket ``members``, refining oversized buckets that span many groups.

        The refined buckets cover every match among texts from oversized buckets, so any other
        bucket that contains only those texts is dropped as well.
        """
        width = self._width
        oversized = materialize(
            _find_multi_group_buckets(members).filter(
                col("outsiders") > SMALL_BUCKET_SIZE
            )
        )
        if oversized.isEmpty():
            return members
        to_refine = join_lookup(members, oversized.select("bucket"), "bucket", "inner")
        to_refine = materialize(to_refine.select("text_id", "group").distinct())

        def compute_shingles(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, width)
            return [arrays.to_list_array(sets.bounds, sets.values.view(np.int64))]

        texts = self._texts_among(to_refine).join(to_refine, "text_id")
        sets = materialize(
            with_arrow_columns(
                texts,
                col("text"),
                compute_shingles,
                "shingles array<bigint>",
                to_refine.columns,
            )
        )
        retained = materialize(
            members.join(to_refine, "text_id", "anti").select("bucket").distinct()
        )
        refined = refine_buckets(sets, self._min_percent)
        rebucketed = materialize(
            join_lookup(members, retained, "bucket", "inner").unionByName(refined)
        )
        release_materialized(sets)
        return rebucketed

    def _pairs_across(self, members: DataFrame) -> DataFrame:
        """Generate candidate pairs covering all matches that share a ``bucket`` but no ``group``.

        Only texts outside a bucket's largest group probe for matches, and they do so in two
        *pools*: the other outside texts, and the largest group as a whole. They therefore probe
        that group once, however many buckets they share with it. If a large group is sparse in the
        bucket, they probe only its members in that bucket. Pools are split into tiles to distribute
        large pools across tasks.
        """
        group_sizes = members.groupBy(col("group").alias("main")).agg(
            count_distinct("text_id").alias("texts")
        )
        bucket_stats = join_lookup(
            materialize(_find_multi_group_buckets(members)),
            materialize(group_sizes),
            "main",
        )
        outside_main = col("group") != col("main")
        is_sparse = (col("insiders") <= SMALL_BUCKET_SIZE) & (
            col("texts") > SMALL_BUCKET_SIZE * col("insiders")
        )
        pool_roles = explode_records(
            [
                {
                    "pool": col("bucket"),
                    "seeks": outside_main,
                    "offers": outside_main | is_sparse,
                },
                {
                    "pool": col("main"),
                    "seeks": outside_main & ~is_sparse,
                    "offers": ~outside_main & ~is_sparse,
                },
            ]
        )
        entries = materialize(
            join_lookup(members, materialize(bucket_stats), "bucket", "inner")
            .select("text_id", "group", pool_roles)
            .filter("seeks OR offers")
            .distinct()
            .join(self._candidates, "text_id")
        )
        num_tiles = ceil(count_if("offers") / TEXTS_PER_TILE).alias("tiles")
        large_pools = materialize(
            entries.groupBy("pool").agg(num_tiles).filter(col("tiles") > 1)
        )
        tiled = join_lookup(entries, large_pools, "pool").fillna(1, "tiles")

        all_tiles = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
        assigned_tile = pmod("text_id", "tiles").alias("tile")
        left = self._side(
            tiled.filter("seeks"), "a", "pool", all_tiles, col("group").alias("own")
        )
        right = self._side(
            tiled.filter("offers"), "b", "pool", assigned_tile, "group", "seeks"
        )
        is_canonical_order = ~col("seeks") | (col("own") < col("group"))
        return left.join(right, ["pool", "tile"]).filter(
            is_canonical_order & self._plausible()
        )

    @staticmethod
    def _side(profiles: DataFrame, end: str, *extra_cols: str | Column) -> DataFrame:
        prefixed = (
            col(name).alias(f"{end}_{name}") for name in ("n_shingles", "short", "long")
        )
        return profiles.select(col("text_id").alias(end), *prefixed, *extra_cols)

    def _plausible(self) -> Column:
        """Return a predicate for whether texts ``a`` and ``b`` pass the size and bitmap filters."""
        percent = self._min_percent
        sizes = (col("a_n_shingles"), col("b_n_shingles"))
        scaled_limit = (100 - percent) * sum(sizes)
        return (
            (100 * least(*sizes) >= percent * greatest(*sizes))
            & (
                (100 + percent) * _short_bitmap_distance(col("a_short"), col("b_short"))
                <= scaled_limit
            )
            & (
                (100 + percent) * _long_bitmap_distance(col("a_long"), col("b_long"))
                <= scaled_limit
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (``a``, ``b``) pairs that meet the threshold, with their ``similarity``."""
        width = self._width
        pairs = materialize(
            pairs.select(least("a", "b"), greatest("a", "b")).toDF("a", "b").distinct()
        )
        if pairs.isEmpty():
            return pairs.withColumn("similarity", lit(1.0))
        texts = self._texts_among(
            pairs.select(explode(array("a", "b")).alias("text_id"))
        )
        with_texts = resolve_keys(
            pairs, {end: texts.toDF(end, f"{end}_text") for end in "ab"}
        )

        def compute_overlap(text_pairs: pa.ListArray) -> list[np.ndarray]:
            encoded = text_pairs.flatten().dictionary_encode()
            sets = shingle_sets(encoded.dictionary, width)
            pair_indices = encoded.indices.to_numpy().reshape(-1, 2)
            overlap = np.array([sets.overlap(*pair) for pair in pair_indices.tolist()])
            return [overlap, sets.sizes[pair_indices].sum(axis=1) - overlap]

        compared = with_arrow_columns(
            with_texts,
            array("a_text", "b_text"),
            compute_overlap,
            "shared bigint, either bigint",
            ["a", "b"],
        )
        matches = compared.filter(
            100 * col("shared") >= self._min_percent * col("either")
        )
        return materialize(
            matches.select(
                "a", "b", (col("shared") / col("either")).alias("similarity")
            )
        )

    def _texts_among(self, text_ids: DataFrame) -> DataFrame:
        """Return the deduplicated texts for ``text_ids``, possibly with false positives.

        A fixed-size bitmap filter drops most other texts before the shuffle.
        """
        slot = pmod("text_id", FILTER_BITS)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (slot % 64).cast("int")
        )
        nonzero_words = (
            text_ids.groupBy(shiftright(slot, 6).alias("word"))
            .agg(bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(FILTER_BITS // 64, np.int64)
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        broadcast_bitmap = text_ids.sparkSession.sparkContext.broadcast(bitmap)

        def filter_batches(batches: Batches) -> Batches:
            for batch in batches:
                word, bit = np.divmod(batch["text_id"].to_numpy() % FILTER_BITS, 64)
                yield batch.filter((broadcast_bitmap.value[word] >> bit) & 1 == 1)

        texts = self._texts.drop("doc_id")
        return materialize(
            map_partitions(texts, filter_batches, texts.schema).dropDuplicates(
                ["text_id"]
            )
        )


def _text_id() -> Column:
    return xxhash64(sanitized_text()).alias("text_id")


def _document_key() -> Column:
    """Return a key that identifies a document and sorts by id, nulls last."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_id")


def _group() -> Column:
    return coalesce("component", "text_id").alias("group")


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return each ``bucket`` that spans multiple groups, with its largest group as ``main``.

    ``insiders`` and ``outsiders`` count the bucket's members inside and outside that group.
    """
    return (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "group"))["group"].alias("main"),
            F.max("count").alias("insiders"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(col("outsiders") > 0)
    )


def _short_bitmap_distance(a: Column, b: Column) -> Column:
    return sum(bit_count(a[word].bitwiseXOR(b[word])) for word in range(BITMAP_WORDS))


def _long_bitmap_distance(a: Column, b: Column) -> Column:
    """Return the Hamming distance of two bitmaps, XOR-folding one if it is twice as long.

    Empty bitmaps and incompatible lengths give 0, which is a safe lower bound.
    """
    length = least(size(a), size(b))

    def count_differing_bits(index: Column) -> Column:
        words = (
            get(bitmap, index + half * length) for bitmap in (a, b) for half in (0, 1)
        )
        return bit_count(
            reduce(Column.bitwiseXOR, (coalesce(word, lit(0)) for word in words))
        )

    is_comparable = (length > 0) & (size(a) + size(b) <= 3 * length)
    distance = total(transform(sequence(lit(0), length - 1), count_differing_bits))
    return when(is_comparable, distance).otherwise(0)


def _drop_recent_duplicates(batches: Batches) -> Batches:
    """Drop texts this task has seen recently, so heavily duplicated texts do not skew a range."""
    seen: set[int] = set()
    for batch in batches:
        if len(seen) > REMEMBERED_TEXTS:
            seen.clear()
        ids = batch["text_id"].to_numpy().tolist()
        if unseen := {
            text_id: row for row, text_id in enumerate(ids) if text_id not in seen
        }:
            seen.update(unseen)
            yield batch.take(list(unseen.values()))


def _serialize_signatures(
    signatures: partenum.Signatures, texts: int
) -> pa.BinaryArray:
    """Serialize each text's signatures as 8-byte values whose lowest bit is the ``common`` flag."""
    values = signatures.values.view(np.int64) & ~1 | signatures.common
    offsets = values.itemsize * np.searchsorted(signatures.owners, np.arange(texts + 1))
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), texts, buffers)


def _pack_signatures_by_range(batch: pa.RecordBatch, num_ranges: int) -> pa.RecordBatch:
    """Pack the ``signatures`` of a batch of texts into one row per hash range."""
    data, offsets = arrays.to_utf8_bytes(batch["signatures"])
    values = data.view(np.int64)
    text_ids = np.repeat(
        batch["text_id"].to_numpy(), np.diff(offsets) // values.itemsize
    )
    range_ids = np.where(values & 1, (values >> 1) ^ text_ids, values >> 1) % num_ranges
    order = np.argsort(range_ids.astype(np.min_scalar_type(num_ranges)), kind="stable")
    starts = np.flatnonzero(arrays.run_start_mask(range_ids[order]))
    range_offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "range": range_ids[order[starts]].astype(np.int32),
            "signatures": arrays.to_list_array(range_offsets, values[order]),
            "texts": arrays.to_list_array(range_offsets, text_ids[order]),
        }
    )


def _signatures_to_buckets(packed: pa.Table) -> pa.Table:
    """Convert a range's shared and common signatures into buckets.

    Near-duplicates share many signatures, so a shared signature's bucket id is derived from its
    members, which lets identical buckets be deduplicated.
    """
    values, text_ids = (
        packed[name].combine_chunks().flatten().to_numpy()
        for name in ("signatures", "texts")
    )
    order = np.argsort(values)
    is_duplicate = ~arrays.run_start_mask(values[order])
    order = order[is_duplicate | np.roll(is_duplicate, -1) | (values[order] & 1 == 1)]
    values, text_ids = _distinct_pairs(values[order], text_ids[order])

    offsets = np.append(np.flatnonzero(arrays.run_start_mask(values)), len(values))
    run_ids = arrays.list_parent_indices(offsets)
    is_common = values & 1 == 1
    buckets = np.where(
        is_common, values, np.diff(arrays.sizes_to_offsets(text_ids)[offsets])[run_ids]
    )
    keep_mask = is_common | (np.diff(offsets)[run_ids] > 1)
    return pa.table(
        _distinct_pairs(buckets[keep_mask], text_ids[keep_mask]), ["bucket", "text_id"]
    )


def _distinct_pairs(primary: np.ndarray, secondary: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort((secondary, primary))
    order = order[arrays.run_start_mask(primary[order], secondary[order])]
    return [primary[order], secondary[order]]
