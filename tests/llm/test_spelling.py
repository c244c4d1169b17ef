"""Tests for spelling groups against a brute-force pairwise comparison of synthetic words."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, table
from tests.support import sort_rows, collect_tuples
from waybill.llm import arrays
from waybill.llm.kd_tree import KdTree
from waybill.llm.letter_counts import WordIndex, encode_words
from waybill.llm.spelling import (
    group_spellings,
    find_similar_word_pairs,
    extract_word_occurrences,
)


def is_near(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def all_pairs(words) -> set[tuple[str, str]]:
    return {pair for pair in combinations(sorted(words), 2) if is_near(*pair)}


def pairs_by_deletion(words) -> set[tuple[str, str]]:
    """Return the same pairs as ``all_pairs``, using a deletion index to scale to larger inputs."""
    deletion_index = defaultdict(set)
    for word in words:
        for i in range(len(word) + 1):
            deletion_index[word[:i] + word[i + 1 :]].add(word)
    return set().union(*map(all_pairs, deletion_index.values()))


def expected_groups(
    occurrences, min_length, min_count, dominance, find_pairs=all_pairs
) -> list[tuple]:
    raw_counts = Counter(
        word for word in occurrences if word and len(word) >= min_length
    )
    counts = {word: count for word, count in raw_counts.items() if count >= min_count}
    neighbours = defaultdict(list)
    for left, right in find_pairs(counts):
        neighbours[left].append(right)
        neighbours[right].append(left)
    top_neighbours = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
    }
    corrections = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word in counts
    )


def random_words(rng: random.Random, count: int, letters: str) -> list[str]:
    return sorted(
        {"".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(count)}
    )


def test_range_search_finds_all_matches_and_prunes_most_leaves():
    points = (
        np.random.default_rng(0)
        .multinomial(9, np.full(16, 1 / 16), 3000)
        .astype(np.int8)
    )
    tree = KdTree(points[:2000], leaf_size=2)
    queries = points[-200:]
    leaf_ids = tree.leaf_of(points)
    for gain, loss in ((0, 0), (0, 1), (1, 1), (2, 2)):
        visited = set(zip(*tree.leaves_in_range(queries, gain, loss).tolist()))
        delta = points - queries[:, None]
        in_range = (delta.clip(0).sum(axis=2) <= gain) & (
            (-delta).clip(0).sum(axis=2) <= loss
        )
        query_idx, point_idx = np.nonzero(in_range)
        assert set(zip(query_idx.tolist(), leaf_ids[point_idx].tolist())) <= visited
        assert gain == 2 or len(visited) < 0.05 * len(queries) * tree.leaves


def test_letter_order_is_verified_even_if_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(arrays, "scramble", np.zeros_like)
    words = random_words(random.Random(0), 900, "abc")
    short_words, long_words = (
        [word for word in words if len(word) == length] for length in (4, 5)
    )
    alphabet = np.array([*b"abc"], np.uint32)
    index = WordIndex(encode_words(pa.array(short_words), alphabet), 3)
    actual = []
    for queries in (short_words, long_words):
        pairs = index.near(
            encode_words(pa.array(queries), alphabet),
            np.full(len(queries), queries is short_words),
        )
        actual += [
            tuple(sorted((queries[i], short_words[j])))
            for i, j in np.hstack([*pairs]).T
        ]
    assert sorted(actual) == sorted(
        all_pairs(short_words + long_words) - all_pairs(long_words)
    )


def test_finds_each_pair_once_across_cells_with_many_anagrams(spark):
    words = random_words(random.Random(1), 1500, "abcé🙂")
    for letters in ("uvwxyz", "tvwxyz", "vwxyz"):
        words += map("".join, permutations(letters))
    vocabulary = table(
        spark, "word string, n bigint", [(word, len(word)) for word in words]
    )
    actual = collect_tuples(
        find_similar_word_pairs(vocabulary, task_values=2500, max_sample_values=9000)
    )
    assert all(
        (len(word), len(other)) == (n, other_n) for word, n, other, other_n in actual
    )
    assert sorted(tuple(sorted(row[::2])) for row in actual) == sorted(
        pairs_by_deletion(words)
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    words = random_words(rng, 500, "abÉ￮🙂")
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 2, 2, 5, 6, 6, 18, 60]))
    ]
    chain = ["z" * length for length in range(3, 9)]
    occurrences += [word for step, word in enumerate(chain) for _ in range(2 * 3**step)]
    occurrences += [None, "", "q" * 3000, "q" * 2999, "q" * 2999 + "r"] * 2
    words_df = table(
        spark,
        "word string, n string, root int",
        [(word, "clash", 1) for word in occurrences],
    )
    expected = expected_groups(occurrences, 2, 2, 3)
    assert sort_rows(group_spellings(words_df, min_length=2, dominance=3)) == expected
    assert ("zzz", "zzzz", "zzzzzzzz", 2, 1, 6) in expected
    assert all_pairs(words) == pairs_by_deletion(words)


def test_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    words_df = extract_word_occurrences(
        documents(spark, ["ÀBc×D e9Ñu ŁÓd", *EDGE_CASE_TEXTS[:4], "x" * 200_000]), 2
    )
    assert sort_rows(words_df) == [
        (0, "Àbc×d"),
        (0, "Ñu"),
        (0, "Ód"),
        (5, "x" * 200_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(group_spellings(extract_word_occurrences(documents(spark, []))))
        == []
    )
