"""Group the spelling variants of a word under its canonical form.

Two words are *neighbours* if their Levenshtein distance over code points is 1. Their letter-count
vectors are then within an L1 distance of 2, so neighbours are found by range searches in k-d trees,
one tree per word length.

The top levels of each tree partition the vocabulary into *cells*. A word is indexed in one home
cell, and queries the cells of its own and the next shorter length whose bounding box is in range. A
task builds a cell's subtree and runs those queries on it; see :mod:`waybill.llm.letter_counts`.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from waybill.functions.text import ascii_lower
from waybill.llm.batches import Batches, map_partitions
from waybill.llm.corpus import sanitized_text
from waybill.llm.kd_tree import KdTree
from waybill.llm.letter_counts import WordIndex, count_letters, encode_words
from waybill.operators.joins import join_lookup
from waybill.operators.shaping import explode_records
from waybill.runtime import materialize, shuffle_partitions

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
SAMPLES_PER_CELL = 256
MIN_SAMPLES_PER_CELL = 8
COUNTS_PER_CHUNK = 2_000_000

_CELL_KEYS = ["length", "leaf"]
_PAIRS_SCHEMA = "word string, n bigint, other string, other_n bigint"


def extract_word_occurrences(
    documents: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for every maximal run of ``letters``.

    ``letters`` is the body of a regex character class. Runs shorter than ``min_length`` are
    skipped, a null text yields no rows, and other columns are ignored.
    """
    runs = regexp_extract_all(sanitized_text(), lit(f"[{letters}]{{{min_length},}}"), 0)
    run = col("run")
    lowercased = when(octet_length(run) == F.length(run), lower(run)).otherwise(
        ascii_lower(run)
    )
    exploded = documents.select("doc_id", explode(runs).alias("run"))
    return exploded.select("doc_id", lowercased.alias("word"))


def group_spellings(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    Each input row is one occurrence, so duplicate rows are counted. Null and empty words and all
    other columns are ignored, word length is unbounded, and empty input gives empty output.

    ``n`` counts a word's occurrences and ``n_near`` its neighbours. ``form`` is its most frequent
    neighbour, with ties broken by code-point order, provided that ``form_n`` is at least
    ``dominance`` times ``n``; otherwise both are null. ``root`` is the end of the chain of forms.
    """
    if dominance < 2:
        raise ValueError("A form has to be at least twice as common as its variants")
    vocabulary = materialize(
        occurrences.select(make_valid_utf8("word").alias("word"))
        .filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    symmetric_pairs = explode_records(
        {"word": col(word), "rarity": -col(count), "other": col(other)}
        for word, count, other in (("word", "other_n", "other"), ("other", "n", "word"))
    )
    neighbours = (
        find_similar_word_pairs(vocabulary)
        .select(symmetric_pairs)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"), F.min(struct("rarity", "other")).alias("best")
        )
    )
    dominant = when(-col("best.rarity") >= dominance * col("n"), col("best"))
    words = materialize(
        vocabulary.join(neighbours, "word", "left").select(
            "word",
            dominant["other"].alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            (-dominant["rarity"]).alias("form_n"),
        )
    )
    return _with_roots(words, dominance).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_similar_word_pairs(
    vocabulary: DataFrame,
    task_values: int = 4_000_000,
    max_sample_values: int = 8_000_000,
) -> DataFrame:
    """Return each pair of non-empty neighbours once, as ``word``, ``n``, ``other``, ``other_n``.

    A word's size in values is its length plus the alphabet size. A task holds about ``task_values``
    values each of indexed words and query words. A skewed cell, such as one with many anagrams, is
    split across tasks. The partition trees are fitted on a sample of at most about
    ``max_sample_values`` letter counts, which affects the partitioning but never the result.
    """
    spark = vocabulary.sparkSession
    letters = vocabulary.select(explode(split("word", ""))).distinct().collect()
    alphabet = np.array(sorted(ord(letter) for (letter,) in letters), np.uint32)
    if not len(alphabet):
        return spark.createDataFrame([], _PAIRS_SCHEMA)
    partition_trees = spark.sparkContext.broadcast(
        _build_partition_trees(vocabulary, alphabet, task_values, max_sample_values)
    )

    def route_to_cells(batches: Batches) -> Batches:
        for length, words, counts in _group_by_length(batches, alphabet):
            for target_length in filter(None, (length, length - 1)):
                tree = partition_trees.value.get(target_length) or KdTree(counts[:1], 1)
                word_idx, leaf = tree.leaves_in_range(
                    counts, int(target_length == length), 1
                )
                # For two words of equal length, only the one in the lower leaf queries the other.
                home_leaf = (
                    tree.leaf_of(counts)[word_idx] if target_length == length else -1
                )
                cell_cols = [
                    np.full(len(word_idx), target_length),
                    leaf,
                    leaf == home_leaf,
                ]
                names = [*_CELL_KEYS, "home", *words.column_names]
                yield pa.record_batch(
                    [*cell_cols, *words.take(word_idx).columns], names
                ).filter(leaf >= home_leaf)

    schema = "length bigint, leaf bigint, home boolean, word string, n bigint"
    word_counts = vocabulary.select("word", col("n").cast("long"))
    routed = materialize(map_partitions(word_counts, route_to_cells, schema))

    word_size = F.length("word") + len(alphabet)
    salt_counts = routed.groupBy(*_CELL_KEYS).agg(
        ceil(F.sum(when(col("home"), word_size)) / task_values).alias("tiles"),
        ceil(F.sum(word_size) / task_values).alias("shifts"),
    )
    routed = join_lookup(
        routed, materialize(salt_counts.filter(col("tiles") > 0)), _CELL_KEYS, "inner"
    )

    def assign_salt(count_col: str) -> Column:
        return pmod(xxhash64("word"), count_col)

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def group_by_task(
        df: DataFrame, index_salt: Column, query_salt: Column
    ) -> GroupedData:
        keys = [*_CELL_KEYS, "tile", "shift"]
        fields = ["home", "word", "n"]
        salted = df.select(*_CELL_KEYS, index_salt, query_salt, *fields).toDF(
            *keys, *fields
        )
        # Cells are small but compute-heavy, so AQE must not coalesce their partitions by size.
        return salted.repartition(shuffle_partitions(spark), *keys).groupBy(*keys)

    return (
        group_by_task(
            routed.filter("home"), assign_salt("tiles"), explode_salts("shifts")
        )
        .cogroup(group_by_task(routed, explode_salts("tiles"), assign_salt("shifts")))
        .applyInArrow(
            lambda words, queries: _search_cell(words, queries, alphabet), _PAIRS_SCHEMA
        )
    )


def _group_by_length(
    batches: Batches, alphabet: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield the word length, rows and letter counts of each chunk of equal-length words."""
    chunk_size = COUNTS_PER_CHUNK // len(alphabet) + 1
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(lengths).tolist():
            group = batch.filter(lengths == length)
            for words in (
                group[start : start + chunk_size]
                for start in range(0, len(group), chunk_size)
            ):
                yield length, words, count_letters(
                    encode_words(words["word"], alphabet), len(alphabet)
                )


def _build_partition_trees(
    vocabulary: DataFrame,
    alphabet: np.ndarray,
    task_values: int,
    max_sample_values: int,
) -> dict[int, KdTree]:
    """Build a tree per word length whose leaves are cells. A length with no tree is a single cell."""
    alphabet_size = len(alphabet)
    max_fraction = max_sample_values / (alphabet_size * vocabulary.count())
    fraction = min(1.0, SAMPLES_PER_CELL * alphabet_size / task_values, max_fraction)

    def vectorize(batches: Batches) -> Batches:
        for length, _, counts in _group_by_length(batches, alphabet):
            yield pa.record_batch(
                {"length": [length], "counts": [counts.astype("i4").tobytes()]}
            )

    sample = vocabulary.select("word").sample(fraction, seed=0)
    counts_by_length: dict[int, list[bytes]] = {}
    for length, counts in map_partitions(
        sample, vectorize, "length bigint, counts binary"
    ).collect():
        counts_by_length.setdefault(length, []).append(counts)
    return {
        length: KdTree(
            np.frombuffer(b"".join(counts), "i4").reshape(-1, alphabet_size),
            max(
                MIN_SAMPLES_PER_CELL,
                int(fraction * task_values / (length + alphabet_size)),
            ),
        )
        for length, counts in counts_by_length.items()
    }


def _search_cell(words: pa.Table, queries: pa.Table, alphabet: np.ndarray) -> pa.Table:
    """Return the neighbour pairs between a cell's query words and its indexed words."""

    def encode(table: pa.Table) -> np.ndarray:
        return encode_words(table["word"].combine_chunks(), alphabet)

    pairs = [np.empty((2, 0), np.int64)]
    if len(words) and len(queries):
        index = WordIndex(encode(words), len(alphabet))
        lengths = pc.utf8_length(queries["word"]).to_numpy()
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            query_batch = queries.take(row_indices)
            matches = index.near(encode(query_batch), query_batch["home"].to_numpy())
            pairs += (
                np.stack([row_indices[query_idx], word_idx])
                for query_idx, word_idx in matches
            )
    query_idx, word_idx = np.hstack(pairs)
    sides = (queries.take(query_idx), words.take(word_idx))
    columns = [side[name] for side in sides for name in ("word", "n")]
    return pa.table(columns, ["word", "n", "other", "other_n"])


def _with_roots(words: DataFrame, dominance: int) -> DataFrame:
    """Add a ``root`` column with the end of each word's chain of forms.

    Each link multiplies ``n`` by at least ``dominance``, which bounds the chain length. Uses
    pointer jumping: each iteration doubles the distance covered.
    """
    (max_ratio,) = words.agg(F.max("form_n") / F.min("n")).first()
    max_chain_length = int(math.log(max_ratio or 1, dominance) + 1e-9)
    resolved = words.withColumn("root", coalesce("form", "word"))
    for iteration in range(max(max_chain_length - 1, 0).bit_length()):
        resolved = materialize(resolved) if iteration else resolved
        next_roots = (
            resolved.filter(isnotnull("form"))
            .select("word", "root")
            .toDF("root", "further")
        )
        resolved = join_lookup(resolved, next_roots, "root").select(
            *words.columns, coalesce("further", "root").alias("root")
        )
    return resolved
