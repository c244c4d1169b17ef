"""Test the licence scan against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_sorted_records,
    stored,
    table,
)
from waybill.llm.license_notices import SUPERSEDED_LICENSES, PHRASES, TEMPLATES
from waybill.llm.licenses import scan_licenses
from waybill.llm.queries import license_findings


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_scan_result(
    doc_id: int, text: str | None, templates=TEMPLATES, min_percent: int = 90
) -> dict:
    words = words_of(text)
    phrase_matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    notices, block_start = [], 0
    for block in map(words_of, re.split(r"(?<=[.!?\n])\r?\n", text or "")):
        for label, template in templates:
            template_words, window_size = (
                set(words_of(template)),
                len(words_of(template)) * 3 // 2,
            )
            starts = (pos for pos, word in enumerate(block) if word in template_words)
            max_overlap = max(
                (
                    len(template_words & set(block[pos : pos + window_size]))
                    for pos in starts
                ),
                default=0,
            )
            if 100 * max_overlap >= min_percent * len(template_words):
                notices.append(
                    (block_start, len(block), label, max_overlap / len(template_words))
                )
        block_start += len(block)
    phrase_labels = {label for _, label in phrase_matches}
    superseded = {
        (pos, other_label)
        for pos, _, label, _ in notices
        for other_label in SUPERSEDED_LICENSES.get(label, ())
    }
    notice_labels = {
        label for pos, _, label, _ in notices if (pos, label) not in superseded
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(phrase_matches),
        "first_word": min(phrase_matches)[0] if phrase_matches else None,
        "last_word": max(phrase_matches)[0] if phrase_matches else None,
        "base_labels": ",".join(sorted(phrase_labels)),
        "labels": ",".join(sorted(phrase_labels | notice_labels)),
        "score": max([0.5 * bool(phrase_matches), *(notice[3] for notice in notices)]),
        "notices": [
            dict(zip(("first_word", "n_words", "label", "containment"), n))
            for n in sorted(notices)
        ],
    }


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(18)]
    templates = [
        (f"t{n % 7}", " ".join(rng.sample(vocabulary, rng.randint(3, 12))))
        for n in range(12)
    ]
    tokens = [*vocabulary, "other", ".\n", "\n", "\r\n\r\n"]
    texts = [
        " ".join(rng.choices(tokens, range(len(tokens) + 2, 2, -1), k=n))
        for n in range(200)
    ]
    rows = collect_sorted_records(
        scan_licenses(documents(spark, texts), templates, min_percent=percent)
    )
    assert rows == [
        expected_scan_result(n, text, templates, percent)
        for n, text in enumerate(texts)
    ]
    assert sum(len(row["notices"]) for row in rows) > 50


def test_handles_wrapped_notices_license_names_and_edge_cases(spark):
    texts = [
        "Intro.\n * Licensed under the\n * APACHE  License,\n * Version 2.0 (the License).\nCode.",
        "cc-by or CC BY, not mit",
        "license: a phrase does not run on from the text before; édition mit licenseé",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_records(scan_licenses(documents(spark, texts).coalesce(1)))
    assert rows == [expected_scan_result(n, text) for n, text in enumerate(texts)]
    assert [(row["labels"], row["score"], row["n_base"]) for row in rows[:3]] == [
        ("apache,apache-2.0", 1.0, 1),
        ("cc-by", 0.5, 2),
        ("", 0.0, 0),
    ]


def test_ignores_scattered_keywords_and_prefers_most_specific_license(spark):
    gnu_template = (
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU {}General Public License as published by the Free Software Foundation; either "
        "version {} of the License, or (at your option) any later version."
    )
    cc_template = (
        "This work is licensed under a Creative Commons {} 4.0 International License."
    )
    expected = {
        "We reserved a table for all of us. Later we talked about human rights.": "",
        "The MIT student lost a driving license and was released under caution.": "",
        gnu_template.format("Lesser ", "2.1"): "lgpl",
        gnu_template.format("", "3"): "gpl,gpl-3.0",
        cc_template.format(
            "Attribution-NonCommercial-NoDerivatives"
        ): "cc-by-nc,cc-by-nd",
        cc_template.format("Attribution"): "cc-by",
        "\n".join(
            map(cc_template.format, ("Attribution", "Attribution-ShareAlike"))
        ): "cc-by,cc-by-sa",
    }
    rows = collect_sorted_records(scan_licenses(documents(spark, expected)))
    assert [row["labels"] for row in rows] == list(expected.values())
    assert [row["score"] for row in rows[:2]] == [0, 0]


def test_sample_corpus_matches_brute_force(spark, sample):
    expected = [
        expected_scan_result(row["doc_id"], row["text"])
        for row in stored(sample, "documents")
    ]
    assert collect_sorted_records(license_findings(spark, sample)) == sorted(
        expected, key=lambda row: row["doc_id"]
    )


def test_handles_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [
        (None, "All rights reserved.", 1, "x"),
        (1, "MIT license", 1),
        (1, "MIT license"),
        (1, ""),
    ]
    docs = table(spark, "doc_id bigint, text string, row int, labels string", rows)
    assert sorted(row.labels for row in scan_licenses(docs).collect()) == [
        "",
        "all-rights-reserved",
        "mit",
        "mit",
    ]
    assert scan_licenses(docs.limit(0)).isEmpty()
