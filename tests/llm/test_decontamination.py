"""Test benchmark overlap against brute-force matching, and its removal. All texts are synthetic."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_text,
    collect_sorted_records,
    table,
)
from tests.support import (
    assert_same_table,
    sort_rows,
    get_physical_plan,
    collect_tuples,
)
from waybill.llm import decontamination
from waybill.llm.decontamination import Decontaminator
from waybill.llm.queries import benchmark_overlap
from waybill.sql_definitions import build_sql_query

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected_findings(text, items, width) -> dict:
    word_matches = list(WORD_PATTERN.finditer(ascii_lower(text).encode()))
    words = [word[0] for word in word_matches]
    hit_positions = set()
    matched_ids = set()
    ngram_index = {}
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall(ascii_lower(item_text).encode())
        for i in range(max(len(item_words) - width + 1, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[i : i + width]), set()).add(item_id)
    for size in set(map(len, ngram_index)):
        for i in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[i : i + size])):
                hit_positions.update(range(i, i + size))
                matched_ids |= item_ids
    starts = (
        word_matches[i].start()
        for i in sorted(hit_positions)
        if i - 1 not in hit_positions
    )
    ends = (
        word_matches[i].end()
        for i in sorted(hit_positions)
        if i + 1 not in hit_positions
    )
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(matched_ids - {None}),
        "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
        "contaminated": bool(hit_positions),
    }


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 64])
def test_scan_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(0)
    items = [
        (n % 25, random_text(rng, rng.choice([2, 3, 5, 6, 20]))) for n in range(30)
    ]
    items += [
        (None, "two words"),
        (90, None),
        (91, "?!"),
        (92, "ÀÉÎ İstanbul"),
        (93, "ab " * 9),
    ]
    items += [(94, items[0][1]), items[1], (95, "àéî")]

    def make_contaminated_text() -> str:
        words = rng.choice(items[:30])[1].split()
        excerpt = rng.choice([" ", ",\n", "_"]).join(words[rng.choice([0, 0, 1, 16]) :])
        return f"{random_text(rng, rng.choice([0, 9]))} é {rng.choice([str, str.upper])(excerpt)}"

    item_parts = items[0][1].partition(" ")[::2]
    texts = [
        *EDGE_CASE_TEXTS,
        *item_parts,
        *(" ".join(make_contaminated_text() for _ in range(n % 4)) for n in range(200)),
    ]
    decontaminator = Decontaminator(
        table(spark, BENCHMARK_SCHEMA, items), 5, max_broadcast_bytes
    )
    actual_df = decontaminator.scan(
        documents(spark, texts).coalesce(2), keep=["doc_id"]
    )
    expected = [
        {"doc_id": n, **expected_findings(text, items, 5)}
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_records(actual_df) == expected
    assert ("Exchange" in get_physical_plan(actual_df)) == (max_broadcast_bytes == 64)


def test_hash_collision_is_not_a_match():
    index_data = {
        "hash": [7, 7],
        "words": ["red fox", "grey owl"],
        "item_ids": [[1], [2]],
    }
    index = decontamination._WindowIndex(pa.table(index_data))
    words = pa.array("red owl grey owl".split())
    assert index.verify(words, 2, np.arange(3), np.full(3, 7)).T.tolist() == [[2, 4, 1]]


def test_removes_only_contaminated_spans_or_documents(spark):
    items = [("b", "Which river is longest?"), ("a", "one two three")]
    decontaminator = Decontaminator(
        table(spark, "item_id string, text string", items), width=3
    )
    texts = [
        "É, one two. WHICH river is longest? Three",
        "(one, two, three)",
        "clean",
        None,
    ]
    rows = [(None, text, "own", 5) for text in [*texts, "clean"]]
    docs = table(spark, "doc_id bigint, text string, n_hit string, spans int", rows)

    assert sort_rows(decontaminator.without_documents(docs)) == sort_rows(rows[2:])
    assert decontaminator.without_documents(docs, max_hit_share=0.5).count() == 4
    pieces_df = decontaminator.without_spans(docs)
    assert pieces_df.columns == [*docs.columns, "piece"]
    split_rows = [(None, "É, one two. ", "own", 5, 0), (None, "? Three", "own", 5, 1)]
    assert sort_rows(pieces_df) == sort_rows(
        split_rows + [(*row, 0) for row in rows[2:]]
    )
    assert decontaminator.scan(pieces_df).filter("contaminated").isEmpty()


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_empty_tables(spark, max_broadcast_bytes):
    for items, texts in (
        ([], ["some words", None]),
        ([(1, "word")], []),
        ([(1, "word")], [""]),
    ):
        decontaminator = Decontaminator(
            table(spark, BENCHMARK_SCHEMA, items), 10, max_broadcast_bytes
        )
        actual = collect_tuples(
            decontaminator.scan(documents(spark, texts)).select("n_hit", "item_ids")
        )
        assert actual == [(0, [])] * len(texts)


def test_sample_overlap_matches_sql_reference(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = pa.table(connection.sql(build_sql_query(benchmark_overlap)))
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_overlap(spark, sample), expected)
