"""Detect and remove benchmark contamination in training documents.

Both sides are tokenised into words: runs of digits, letters and non-ASCII characters, with A to Z
lowercased. A benchmark item's *windows* are its n-grams of ``width`` words, or all its words if it
has fewer. The window hashes are broadcast and probed with every document window, and each match is
verified by comparing words. The documents are read once and not shuffled.

If the windows are too large to broadcast, only a size-bounded Bloom filter of their hashes is sent.
Candidate hashes are joined to the windows, and each document is then verified against its matches.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    collect_set,
    concat,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from waybill.llm import arrays
from waybill.llm.batches import Batches, map_partitions, with_arrow_columns
from waybill.llm.corpus import sanitized_text
from waybill.llm.expressions import column_named, let, pack_row, unpack_row
from waybill.operators.joins import join_lookup
from waybill.runtime import materialize

BITS_PER_WINDOW = 32
BITS_PER_HASH = 4
WINDOWS_PER_CHUNK = 100_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Decontaminator:
    """Check documents for overlap with the items of ``benchmark`` (``item_id``, ``text``).

    Items whose text is null or has no words produce no windows. Rows that share an id form one
    item. Windows with a null id still match but report no item id. Other columns are ignored, and
    an empty benchmark matches nothing. ``max_broadcast_bytes`` caps the broadcast size of both the
    windows and their Bloom filter, and does not affect the results.

    Matching uses only a document's ``text``, which is never truncated, so duplicate rows and nulls
    in other columns have no effect. A null text has no words, and empty input gives empty output.
    Added columns replace input columns of the same name.
    """

    def __init__(
        self, benchmark: DataFrame, width: int = 10, max_broadcast_bytes: int = 64 << 20
    ):
        if width < 1:
            raise ValueError("A window needs a word")
        self._windows = materialize(_build_benchmark_windows(benchmark, width))
        size = octet_length("words") + octet_length(col("item_ids").cast("string"))
        count, total_bytes, widths = self._windows.agg(
            F.count("*"),
            F.sum(size + 8 * F.size("item_ids") + 16),
            collect_set("width"),
        ).first()
        num_slots = min(count * BITS_PER_WINDOW // 8, max_broadcast_bytes) // 8 or 1
        broadcast = benchmark.sparkSession.sparkContext.broadcast
        self._hashes = broadcast(_HashBits.of(self._windows, sorted(widths), num_slots))
        self._all_windows = None
        if (total_bytes or 0) <= max_broadcast_bytes:
            self._all_windows = broadcast(_WindowIndex(self._windows.toArrow()))

    def scan(
        self, documents: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the documents, or only their ``keep`` columns, with contamination columns added.

        ``n_hit`` counts how many of a document's ``n_words`` fall in a matched window, and
        ``contaminated`` is true if any do. ``item_ids`` lists the matched items in ascending order.
        ``spans`` holds the runs of matched words as 0-based UTF-8 byte ranges ``[start, end)``.
        """
        row = (
            pack_row()
            if keep is None
            else struct(*map(column_named, keep)).alias("row")
        )
        return unpack_row(self._findings(documents, row))

    def without_documents(
        self, documents: DataFrame, max_hit_share: float = 0.0
    ) -> DataFrame:
        """Drop documents whose fraction of matched words exceeds ``max_hit_share``."""
        return self._tolerated(documents, max_hit_share).select("row.*")

    def without_spans(
        self, documents: DataFrame, max_hit_share: float = 1.0
    ) -> DataFrame:
        """Remove contaminated spans and return one row per remaining ``piece`` that has a word.

        Pieces are numbered from 0 and not concatenated, since that could create a new match. A
        clean document is returned unchanged as piece 0. Documents whose fraction of matched words
        exceeds ``max_hit_share`` are dropped entirely.
        """

        def split_on_spans(text: Column) -> Column:
            starts = concat(array(lit(0)), col("spans.end"))
            ends = concat(col("spans.start"), array(length(text)))
            pieces = zip_with(
                starts, ends, lambda pos, end: substring(text, pos + 1, end - pos)
            )
            return F.filter(
                pieces.cast("array<string>"),
                lambda piece: piece.rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"),
            )

        text = col("row.text")
        clean_pieces = let(make_valid_utf8(text).cast("binary"), split_on_spans)
        pieces = when(col("contaminated"), clean_pieces).otherwise(array(text))
        return unpack_row(
            self._tolerated(documents, max_hit_share)
            .select("row", posexplode(pieces).alias("piece", "rest"))
            .select(col("row").withField("text", col("rest")).alias("row"), "piece")
        )

    def _tolerated(self, documents: DataFrame, max_hit_share: float) -> DataFrame:
        findings = self._findings(documents, pack_row())
        return findings.filter(col("n_hit") <= max_hit_share * col("n_words"))

    def _findings(self, documents: DataFrame, row: Column) -> DataFrame:
        bloom_filter = self._hashes
        all_windows = self._all_windows
        df = documents.select(row, sanitized_text().alias("text"))
        if all_windows is None:
            df = self._with_windows_met(df)

        def scan_batch(batch: pa.StructArray) -> list:
            texts, *matches = batch.flatten()
            index = (
                _WindowIndex(_matches_to_table(*matches))
                if matches
                else all_windows.value
            )
            return _find_contamination(texts, bloom_filter.value, index)

        schema = (
            f"n_words bigint, n_hit bigint, item_ids {dict(self._windows.dtypes)['item_ids']}, "
            "spans array<struct<start int, end int>>"
        )
        findings = with_arrow_columns(
            df, struct(*df.columns[1:]), scan_batch, schema, ["row"]
        )
        return findings.withColumn("contaminated", col("n_hit") > 0)

    def _with_windows_met(self, df: DataFrame) -> DataFrame:
        """Add the windows whose hashes occur in each text. False positives are harmless."""
        bloom_filter = self._hashes

        def find_candidates(batches: Batches) -> Batches:
            for batch in batches:
                words = _words(batch["text"])
                for _, starts, hashes in bloom_filter.value.passing(words):
                    ids = batch["text_id"].take(
                        np.searchsorted(words.bounds, starts, "right") - 1
                    )
                    yield pa.record_batch({"text_id": ids, "hash": hashes})

        df = df.withColumn("text_id", xxhash64("text"))
        candidates = map_partitions(
            df.drop("row"), find_candidates, "text_id bigint, hash bigint"
        )
        matches = (
            join_lookup(
                materialize(candidates.distinct()), self._windows, "hash", "inner"
            )
            .groupBy("text_id")
            .agg(collect_list(struct("hash", "words", "item_ids")).alias("met"))
        )
        return join_lookup(df, materialize(matches), "text_id").select(
            "row", "text", "met"
        )


class _HashBits(NamedTuple):
    """Blocked Bloom filter for windows of the given ``widths``. Each hash sets bits in one slot."""

    widths: list[int]
    slots: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, widths: list[int], size: int) -> "_HashBits":
        def compute_masks(batches: Batches) -> Batches:
            for batch in batches:
                yield pa.record_batch(
                    cls._marks(batch["hash"].to_numpy(), size), ["slot", "bits"]
                )

        masks = map_partitions(
            windows.select("hash"), compute_masks, "slot bigint, bits bigint"
        )
        slot_masks = masks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        slots = np.zeros(size, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(widths, slots)

    @staticmethod
    def _marks(hashes: np.ndarray, size: int) -> list[np.ndarray]:
        bits = np.bitwise_or.reduce(
            [1 << (hashes >> 6 * n & 63) for n in range(BITS_PER_HASH)]
        )
        return [(hashes >> 32 & 0x7FFF_FFFF) * size >> 31, bits]

    def passing(
        self, words: arrays.Spans
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the width, start word indices and hashes of windows that pass the filter."""
        for width, hashes in _window_hashes(words, self.widths):
            slot, bits = self._marks(hashes, len(self.slots))
            starts = np.flatnonzero(self.slots[slot] & bits == bits)
            starts = starts[
                starts + width
                <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
            ]
            for offset in range(0, len(starts), WINDOWS_PER_CHUNK):
                chunk = starts[offset : offset + WINDOWS_PER_CHUNK]
                yield width, chunk, hashes[chunk]


class _WindowIndex:
    """Distinct windows sorted by hash, with their words and item ids."""

    def __init__(self, windows: pa.Table):
        windows = windows.sort_by("hash")
        self._hashes = windows["hash"].to_numpy()
        self._words = windows["words"].combine_chunks()
        id_lists = windows["item_ids"].combine_chunks()
        self._item_ids = id_lists.flatten().unique().sort()
        self._items = pc.index_in(id_lists.flatten(), self._item_ids).to_numpy()
        self._item_bounds = arrays.sizes_to_offsets(id_lists.value_lengths().to_numpy())

    def verify(
        self, tokens: pa.Array, width: int, starts: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return stacked start word, end word (exclusive) and window indices of exact matches."""
        candidate_idx, window_idx = arrays.find_matching_indices(hashes, self._hashes)
        starts = starts[candidate_idx]
        is_match = pc.equal(
            _join_window_words(tokens, starts, width), self._words.take(window_idx)
        )
        return np.stack([starts, starts + width, window_idx])[
            :, is_match.to_numpy(zero_copy_only=False)
        ]

    def items_of(
        self, text_idx: np.ndarray, window_idx: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        """Return each text's distinct item ids, given the matched (text, window) index pairs."""
        order = np.lexsort((window_idx, text_idx))
        order = order[arrays.run_start_mask(text_idx[order], window_idx[order])]
        bounds = np.searchsorted(text_idx[order], np.arange(num_texts + 1))
        sizes = np.zeros(num_texts, np.int64)
        items = [np.empty(0, np.int64)]
        for i in np.flatnonzero(np.diff(bounds)):
            matched = window_idx[order[bounds[i] : bounds[i + 1]]]
            _, positions = arrays.expand_ranges(
                self._item_bounds[matched], self._item_bounds[matched + 1]
            )
            items.append(np.unique(self._items[positions]))
            sizes[i] = len(items[-1])
        return arrays.to_list_array(
            arrays.sizes_to_offsets(sizes), self._item_ids.take(np.concatenate(items))
        )


def _find_contamination(
    texts: pa.Array, bloom_filter: _HashBits, index: _WindowIndex
) -> list:
    """Compute ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for a batch of texts."""
    words = _words(texts)
    tokens = words.strings()
    hits = (
        index.verify(tokens, *candidates) for candidates in bloom_filter.passing(words)
    )
    starts, ends, window_idx = np.hstack([np.empty((3, 0), np.int64), *hits])

    text_idx = arrays.list_parent_indices(words.bounds)
    num_bins = len(tokens) + 1
    is_hit = (
        np.cumsum(
            np.bincount(starts, None, num_bins) - np.bincount(ends, None, num_bins)
        )[:-1]
        > 0
    )
    run_start = np.append(arrays.run_start_mask(is_hit, text_idx), True)
    first = np.flatnonzero(is_hit & run_start[:-1])
    last = np.flatnonzero(is_hit & run_start[1:])
    base = arrays.to_utf8_bytes(texts)[1][text_idx[first]]
    offsets = [
        (pos - base).astype(np.int32) for pos in (words.starts[first], words.ends[last])
    ]
    spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
    return [
        np.diff(words.bounds),
        np.diff(arrays.sizes_to_offsets(is_hit)[words.bounds]),
        index.items_of(text_idx[starts], window_idx, len(texts)),
        arrays.to_list_array(np.searchsorted(first, words.bounds), spans),
    ]


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct window: ``words``, ``width``, ``hash`` and ``item_ids``."""

    def extract_windows(batches: Batches) -> Batches:
        for batch in batches:
            words = _words(batch["text"])
            tokens = words.strings()
            item_idx = arrays.list_parent_indices(words.bounds)
            widths = np.minimum(np.diff(words.bounds), width)[item_idx]
            in_bounds = np.arange(len(item_idx)) + widths <= words.bounds[item_idx + 1]
            for window_width, hashes in _window_hashes(
                words, np.unique(widths).tolist()
            ):
                starts = np.flatnonzero(in_bounds & (widths == window_width))
                yield pa.record_batch(
                    {
                        "words": _join_window_words(tokens, starts, window_width),
                        "width": widths[starts],
                        "hash": hashes[starts],
                        "item_id": batch["item_id"].take(item_idx[starts]),
                    }
                )

    items = benchmark.select("item_id", sanitized_text().alias("text"))
    schema = f"words string, width bigint, hash bigint, item_id {dict(items.dtypes)['item_id']}"
    windows = map_partitions(items, extract_windows, schema).groupBy(
        "words", "width", "hash"
    )
    return windows.agg(collect_set("item_id").alias("item_ids"))


def _words(texts: pa.Array) -> arrays.Spans:
    return arrays.find_words(pc.ascii_lower(texts), arrays.LOWER_ALPHANUMERIC_MASK)


def _window_hashes(
    words: arrays.Spans, widths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the window hash at every word position, ignoring text boundaries."""
    vocab, inverse = words.distinct()
    vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[inverse]
    hashes = np.zeros(len(word_hashes), np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        last_word_hashes = word_hashes[width - 1 :]
        hashes = hashes[: len(last_word_hashes)] * _HASH_MULTIPLIER + last_word_hashes
        if width in widths:
            yield width, hashes.view(np.int64)


def _join_window_words(tokens: pa.Array, starts: np.ndarray, width: int) -> pa.Array:
    """Join the ``width`` words from each start index with single spaces."""
    return pc.binary_join_element_wise(
        *(tokens.take(starts + i) for i in range(width)), " "
    )


def _matches_to_table(matches: pa.ListArray) -> pa.Table:
    """Flatten a batch's matched windows into a table, deduplicated by ``words``."""
    windows = pa.table(pa.RecordBatch.from_struct_array(matches.flatten()))
    return windows.take(pc.index_in(windows["words"].unique(), windows["words"]))
