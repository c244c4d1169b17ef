"""Tests for quality metrics against a Python reference, and filter decisions against labels."""

import math
import random
import struct
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted_records,
    uses_python_udf,
    stored,
    table,
    split_words,
)
from tests.support import get_physical_plan
from waybill.llm import quality
from waybill.llm.corpus import read_table
from waybill.llm.quality import fit_log_ratios, evaluate_quality
from waybill.llm.queries import trusted_ids


def measures(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    vocab = [f"w{n}" for n in range(100)]
    boundary_cases = [
        vocab[:49],
        vocab[:50],
        vocab[:75] + vocab[:25],
        vocab[:74] + vocab[:25],
    ]
    texts = EDGE_CASE_TEXTS + [" ".join(words) for words in boundary_cases]
    texts += [
        "".join(rng.choices(["a ", "A ", "b\n", "#", "\t"], k=n)) for n in range(120)
    ]
    rows = collect_sorted_records(evaluate_quality(documents(spark, texts), [0.0]))
    assert [{name: row[name] for name in measures("")} for row in rows] == list(
        map(measures, texts)
    )
    assert [row["kept"] for row in rows[len(EDGE_CASE_TEXTS) :][:4]] == [
        False,
        True,
        True,
        False,
    ]


def test_scoring_and_counting_use_the_same_hash_buckets(spark):
    docs = documents(spark, [f"{random_text(random.Random(0), 80)} é 日本語 x"])
    counts = quality._count_buckets(docs, 64)
    (row,) = evaluate_quality(docs, [float(bucket) for bucket in range(64)]).collect()
    assert sum(counts) == 3 * 83
    assert row.log_ratio == pytest.approx(
        sum(b * n for b, n in enumerate(counts)) / sum(counts)
    )


def murmur(text: str) -> int:
    """Compute Spark's string ``hash``: MurmurHash3 with seed 42 and one block per trailing byte."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    data, state = text.encode(), 42
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state = (
            rotate_left(state ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13)
            * 5
            + 0xE6546B64
        )
    state = state % 2**32 ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - (state >> 31 << 32)


def test_log_ratios_and_filter_decisions_match_python_reference(spark):
    def hash_ngrams(text: str | None) -> list[int]:
        words = split_words(text)
        hashes = list(map(murmur, words))
        bigram_hashes = [
            previous >> 1 ^ current for previous, current in zip([-1, *hashes], hashes)
        ]
        return [
            gram % 512
            for gram in [*hashes, *bigram_hashes, *(murmur(w[-2:]) >> 2 for w in words)]
        ]

    rng = random.Random(0)
    texts = [random_text(rng, 70) for _ in range(60)] + EDGE_CASE_TEXTS[:12]
    texts += [" ".join(f"${rng.randrange(30)}é" for _ in range(70)) for _ in range(30)]
    raw_counts, trusted_counts = (
        Counter(g for text in corpus for g in hash_ngrams(text))
        for corpus in (texts, texts[:40])
    )
    scale = trusted_counts.total() / raw_counts.total()
    ratios = [
        math.log((trusted_counts[gram] + 10) / (scale * raw_counts[gram] + 10))
        for gram in range(512)
    ]
    expected = [
        sum(ratios[g] for g in ngrams) / max(len(ngrams), 1)
        for ngrams in map(hash_ngrams, texts)
    ]

    docs = documents(spark, texts)
    fitted_ratios = fit_log_ratios(docs, docs.filter("doc_id < 40"), buckets=512)
    rows = collect_sorted_records(evaluate_quality(docs, fitted_ratios))
    assert [row["log_ratio"] for row in rows] == pytest.approx(expected, abs=1e-5)
    assert [row["kept"] for row in rows] == [True] * 60 + [False] * 42


def test_filter_decisions_agree_with_held_out_labels(spark, larger_sample):
    docs = read_table(spark, larger_sample, "documents")
    ratios = fit_log_ratios(
        docs, trusted_ids(spark, larger_sample).filter("doc_id % 2 = 0")
    )
    scored_df = evaluate_quality(docs, ratios)
    rows_by_id = {
        row["doc_id"]: row for row in collect_sorted_records(scored_df.drop("text"))
    }
    labelled = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in stored(larger_sample, "labels")
    ]
    held_out_results = [
        (row["kept"], label)
        for row, label in labelled
        if row["doc_id"] % 2 and not row["base_failed"]
    ]
    assert all(predicted for predicted, label in held_out_results if label)
    assert sum(
        predicted == label for predicted, label in held_out_results
    ) >= 0.97 * len(held_out_results)
    assert sum(not predicted for predicted, _ in held_out_results) >= 5

    plan = get_physical_plan(scored_df.filter("kept"))
    assert (
        not uses_python_udf(scored_df)
        and "Exchange" not in plan
        and plan.count("regexp_replace") == 1
    )


def test_handles_no_trusted_text_conflicting_columns_and_empty_input(spark):
    docs = table(
        spark,
        "doc_id bigint, text string, kept string, row int",
        [(None, random_text(random.Random(0), 60), "", 7)],
    )
    ratios = fit_log_ratios(docs, docs, buckets=8)
    assert ratios == [0.0] * 8 == fit_log_ratios(docs.limit(0), docs, buckets=8)
    scored_df = evaluate_quality(docs, ratios)
    assert scored_df.select("doc_id", "row", "kept").collect() == [(None, 7, True)]
    assert evaluate_quality(docs.limit(0), ratios).isEmpty()
