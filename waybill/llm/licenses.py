"""License notice detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains enough of the template's distinct words, in any order,
within a window of at most 1.5 times the template's length. Words are ordered by ascending block
frequency in the corpus, and the length, prefix and positional filters of PPJoin (Xiao et al., 2008)
prune candidate pairs without false negatives. Every window of the remaining pairs is verified.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A block
ends at a line break that follows ``.``, ``!``, ``?`` or another line break, so a sentence stays in
one block regardless of line wrapping.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from waybill.functions.literals import array_literal
from waybill.llm import arrays
from waybill.llm.batches import with_arrow_columns
from waybill.llm.corpus import sanitized_text
from waybill.llm.license_notices import SUPERSEDED_LICENSES, PHRASES, TEMPLATES
from waybill.runtime import materialize

NAME_ONLY_SCORE = 0.5

_IS_BLOCK_TERMINATOR = arrays.build_byte_mask(rb"[.!?\n]")
_SCAN_SCHEMA = (
    "n_words bigint, places array<struct<word: bigint, label: string>>, "
    "blocks array<struct<first_word: bigint, n_words: bigint, tokens: array<int>, at: array<int>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = 90,
    superseded: Mapping[str, Sequence[str]] = SUPERSEDED_LICENSES,
) -> DataFrame:
    """Detect license mentions and notices in the full ``text``, returning one row per input row.

    ``n_base`` counts the occurrences of ``phrases``. ``first_word`` and ``last_word`` are the
    zero-based word offsets (out of ``n_words``) of the first and last occurrence, and
    ``base_labels`` is a comma-separated list of the matched labels. ``notices`` lists every block
    that has at least ``min_percent`` of a template's words within one window. ``labels`` adds the
    notice labels, except those ``superseded`` by a more specific notice in the same block.
    ``score`` is the highest containment, 0.5 if a license is only mentioned, and 0 otherwise.

    Null or empty text yields zero words, empty labels and null offsets. Null and duplicate ids are
    passed through, and all other input columns are dropped. The template list is small, so it is
    broadcast. Texts are read only once.
    """
    scanner = _Scanner(templates, phrases)
    scanned = with_arrow_columns(
        documents, sanitized_text(), scanner.scan, _SCAN_SCHEMA, ["doc_id"]
    )
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    blocks = scanned.select("row", inline("blocks"))

    notice = struct("first_word", "n_words", "label", "containment")
    notices_by_row = (
        _match_templates(blocks, scanner, min_percent)
        .groupBy("row")
        .agg(sort_array(collect_list(notice)).alias("notices"))
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    notices = coalesce("notices", array())
    conflicts = [
        f"{label},{other}" for label, others in superseded.items() for other in others
    ]

    def is_effective(current: Column, index: Column) -> Column:
        def supersedes_current(other: Column) -> Column:
            pair = concat_ws(",", other["label"], current["label"])
            return (other["first_word"] == current["first_word"]) & pair.isin(conflicts)

        # Notices are sorted by block, and each block has at most one notice per template.
        radius = len(templates)
        neighbors = F.slice(notices, greatest(index + 1 - radius, lit(1)), 2 * radius)
        return ~exists(neighbors, supersedes_current)

    mention_score = when(size("places") > 0, NAME_ONLY_SCORE).otherwise(0.0)
    return scanned.join(notices_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(
            concat("places.label", F.filter(notices, is_effective)["label"])
        ).alias("labels"),
        greatest(array_max(notices["containment"]), mention_score).alias("score"),
        notices.alias("notices"),
    )


def _match_templates(
    blocks: DataFrame, scanner: "_Scanner", min_percent: int
) -> DataFrame:
    """Return one row per matching (block, template) pair, with ``label`` and ``containment``."""
    blocks = blocks.withColumn("different", array_distinct("tokens"))
    block_frequency = dict(
        blocks.select(explode("different").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    counts = [block_frequency.get(token, 0) for token in range(len(scanner.vocabulary))]
    token_ranks = np.argsort(np.argsort(counts, kind="stable")).tolist()

    # Prefix filter: a matching block must contain at least one of the template's rarest words.
    prefixes = []
    for label, tokens in scanner.templates:
        ranks = sorted({token_ranks[token] for token in tokens})
        min_overlap = max(-(-len(ranks) * min_percent // 100), 1)
        entry = (label, ranks, len(tokens) * 3 // 2, min_overlap)
        prefixes += [(rank, *entry) for rank in ranks[: len(ranks) - min_overlap + 1]]
    prefix_index = blocks.sparkSession.createDataFrame(
        prefixes, "word int, label string, template array<int>, stretch int, needed int"
    )
    min_block_size = min((min_overlap for *_, min_overlap in prefixes), default=1)

    rank_of = array_literal(token_ranks, "int")
    block_size = size("ranks")
    block_prefix = F.slice("ranks", 1, block_size - min_block_size + 1)
    length_filter = block_size >= col("needed")
    # The block must have enough words remaining, starting at the first shared word.
    positional_filter = block_size - col("position") >= col("needed")
    candidates = (
        blocks.filter(size("different") >= min_block_size)
        .withColumn(
            "ranks", sort_array(transform("different", lambda token: rank_of[token]))
        )
        .select("*", posexplode(block_prefix).alias("position", "word"))
        .join(broadcast(prefix_index), "word")
        .filter(length_filter & positional_filter)
    )

    # Keep each pair only at its first shared word, which deduplicates without a shuffle.
    overlap = array_intersect("template", "ranks")
    is_match = (size(overlap) >= col("needed")) & (array_min(overlap) == col("word"))

    def count_window_overlap(start: Column, index: Column) -> Column:
        tokens = F.slice("tokens", index + 1, col("stretch"))
        end = start + col("stretch")
        window = F.filter(tokens, lambda _, offset: col("at")[index + offset] < end)
        return size(
            array_intersect("template", transform(window, lambda t: rank_of[t]))
        )

    # Unlike a filter, a generator is not pushed into the join, where it would run for every pair.
    max_overlap = explode(array(array_max(transform("at", count_window_overlap))))
    verified = (
        candidates.filter(is_match)
        .withColumn("most", max_overlap)
        .filter("most >= needed")
    )
    return verified.withColumn("containment", col("most") / size("template"))


def _find_words(texts: pa.Array) -> arrays.Spans:
    return arrays.find_words(pc.ascii_lower(texts), arrays.LOWER_ALPHANUMERIC_MASK)


class _Scanner:
    """Tokenizes texts with the template and phrase vocabulary, since no other words can match."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], phrases: Mapping[str, str]
    ):
        words = _find_words(
            pa.array([*phrases, *(text for _, text in templates)], pa.string())
        )
        self.vocabulary, tokens = words.distinct()
        encoded = np.split(tokens, words.bounds[1:-1])
        self.phrases = [
            (label, ids) for label, ids in zip(phrases.values(), encoded) if len(ids)
        ]
        self.templates = [
            (label, ids) for (label, _), ids in zip(templates, encoded[len(phrases) :])
        ]

    def scan(self, texts: pa.Array) -> list:
        """Compute the ``n_words``, ``places`` and ``blocks`` columns for a batch of texts."""
        words = _find_words(texts)
        tokens = pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        return [
            np.diff(words.bounds),
            self._places(tokens, words.bounds),
            self._blocks(tokens, words),
        ]

    def _places(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        starts, labels = np.empty(0, np.int64), []
        for label, phrase in self.phrases:
            hits = np.flatnonzero(tokens == phrase[0])
            hits = hits[
                hits + len(phrase)
                <= offsets[np.searchsorted(offsets, hits, side="right")]
            ]
            hits = hits[
                (tokens[hits[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
            ]
            starts = np.append(starts, hits)
            labels = labels + [label] * len(hits)
        order = np.argsort(starts)
        match_offsets = np.searchsorted(starts[order], offsets)
        fields = [
            starts[order] - offsets[arrays.list_parent_indices(match_offsets)],
            pa.array(labels, pa.string()).take(order),
        ]
        return arrays.to_list_array(
            match_offsets, pa.StructArray.from_arrays(fields, ["word", "label"])
        )

    def _blocks(self, tokens: np.ndarray, words: arrays.Spans) -> pa.Array:
        newlines = np.flatnonzero(words.data == ord("\n"))
        prev, prev2 = (words.data.take(newlines - lag, mode="clip") for lag in (1, 2))
        breaks = newlines[
            _IS_BLOCK_TERMINATOR[np.where(prev == ord("\r"), prev2, prev)]
        ]
        boundaries = np.union1d(words.bounds, np.searchsorted(words.starts, breaks))

        in_vocab = np.flatnonzero(tokens >= 0)
        token_blocks = np.searchsorted(boundaries, in_vocab, side="right") - 1
        block_ids, starts = np.unique(token_blocks, return_index=True)
        block_offsets = np.searchsorted(boundaries[block_ids], words.bounds)
        token_offsets = np.append(starts, len(in_vocab))
        fields = {
            "first_word": boundaries[block_ids]
            - words.bounds[arrays.list_parent_indices(block_offsets)],
            "n_words": np.diff(boundaries)[block_ids],
            "tokens": arrays.to_list_array(
                token_offsets, tokens[in_vocab].astype(np.int32)
            ),
            "at": arrays.to_list_array(
                token_offsets, (in_vocab - boundaries[token_blocks]).astype(np.int32)
            ),
        }
        return arrays.to_list_array(
            block_offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
        )
