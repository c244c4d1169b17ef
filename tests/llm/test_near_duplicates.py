"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_text,
    stored,
    table,
    split_words,
)
from tests.support import sort_rows, disable_broadcast_joins
from waybill.llm import arrays, crowds, near_duplicates, partenum
from waybill.llm.near_duplicates import JaccardJoin
from waybill.llm.queries import similar_document_groups
from waybill.llm.shingles import ShingleSets


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def links(sets: dict[int, set], percent: int) -> list[tuple[int, int]]:
    pairs = combinations(sorted(key for key in sets if sets[key]), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def groups(sets: dict[int, set], percent: int) -> list[tuple]:
    members = {key: {key} for key in sets}
    for a, b in links(sets, percent):
        merged = members[a] | members[b]
        members.update(dict.fromkeys(merged, merged))
    return [
        (key, len(sets[key]), min(members[key]), len(members[key]))
        for key in sorted(sets)
    ]


def generate_form_texts(count: int, values: int = 12, typos: float = 0.0) -> list[str]:
    """Generate 200-word forms with twelve variable fields; a ``typos`` fraction contain a typo."""
    rng, texts = random.Random(count), []
    for n in range(count):
        words = [
            f"w{i}-{rng.randrange(values) if i % 16 == 15 else ''}" for i in range(200)
        ]
        if rng.random() < typos:
            words[rng.randrange(200)] = f"typo{n}"
        texts.append(" ".join(words))
    return texts


def count_screened_pairs(spark, monkeypatch, texts: list[str]) -> int:
    """Count the candidate pairs checked by the bitmap filter, including duplicates."""
    counts = []
    original_pairs_across = JaccardJoin._pairs_across

    def counting_pairs_across(join, members):
        with monkeypatch.context() as filter_patch:
            filter_patch.setattr(JaccardJoin, "_plausible", lambda _: lit(True))
            pairs = original_pairs_across(join, members)
        counts.append(pairs.count())
        return pairs.filter(join._plausible())

    with monkeypatch.context() as count_patch:
        count_patch.setattr(JaccardJoin, "_pairs_across", counting_pairs_across)
        JaccardJoin(documents(spark, texts), width=4, min_percent=85).groups()
    return sum(counts)


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_similarity_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    levels = rng.choice(np.array([0, 0, 3, 9], np.uint8), partenum.SKETCH_SLOTS)
    sets = []
    for union_size in [*range(1, 300)] * 6:
        values = rng.integers(2**64, size=union_size, dtype=np.uint64)
        diff_size = union_size - -(-union_size * percent // 100)
        offset = rng.choice([0, diff_size, rng.integers(diff_size + 1)])
        sets += [
            np.sort(values[offset:]),
            np.sort(values[: union_size - diff_size + offset]),
        ]
    batch = ShingleSets(
        np.concatenate(sets), arrays.sizes_to_offsets([len(s) for s in sets])
    )
    set_indices, values, _ = partenum.signatures(batch, percent, levels)
    signatures = np.split(values, np.searchsorted(set_indices, range(1, len(sets))))
    assert all(
        np.intersect1d(*signatures[i : i + 2]).size for i in range(0, len(sets), 2)
    )


def test_matches_brute_force_on_clusters_chains_and_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_TILE", 8)
    rng = random.Random(0)
    original, long_text, passage = (random_text(rng, n).split() for n in (120, 400, 70))

    def make_variant(num_edits: int) -> str:
        edit_positions = rng.sample(range(len(original)), num_edits)
        return " ".join(
            random_text(rng, 1) if i in edit_positions else word
            for i, word in enumerate(original)
        )

    texts = [make_variant(rng.randint(1, 5)) for _ in range(120)]
    texts += [" ".join(long_text[i : i + 100]) for i in range(0, 300, 9)]
    texts += [
        " ".join([*passage, random_text(rng, rng.randint(5, 30))]) for _ in range(60)
    ]
    texts += [texts[0]] * 100 + [texts[1].upper(), *EDGE_CASE_TEXTS, None, "two WORDS"]
    rng.shuffle(texts)
    sets = {n: shingles(text, 3) for n, text in enumerate(texts)}
    similar_pairs = links(sets, 80)
    first_ids = [texts.index(text) for text in texts]

    with disable_broadcast_joins(spark):
        join = JaccardJoin(documents(spark, texts), width=3, min_percent=80)
        assert sort_rows(join.groups()) == groups(sets, 80)
    distinct_pairs = [
        (a, b) for a, b in similar_pairs if (first_ids[a], first_ids[b]) == (a, b)
    ]
    assert sort_rows(join.pairs()) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in distinct_pairs
    ]
    assert sort_rows(join.link_counts()) == [
        (n, sum(n in pair for pair in similar_pairs)) for n in sets
    ]
    representatives = dict(join.representatives().collect())
    assert all(representatives[n] == first_ids[n] for n in sets if texts[n])


def test_candidate_pairs_grow_subquadratically_for_form_texts(spark, monkeypatch):
    small_count, large_count = (
        count_screened_pairs(spark, monkeypatch, generate_form_texts(n, typos=0.1))
        for n in (1000, 4000)
    )
    assert small_count < 0.1 * 1000 * 999 / 2
    assert large_count < 0.03 * 4000 * 3999 / 2
    assert large_count < 6 * small_count


def test_sparsely_linked_form_texts_are_grouped_exactly(spark):
    texts = generate_form_texts(400, values=4, typos=0.3)
    texts += [text.rsplit(" ", n)[0] for n, text in enumerate(texts[:40], 1)]
    expected = groups({n: shingles(text, 4) for n, text in enumerate(texts)}, 85)
    assert 40 < sum(size > 1 for *_, size in expected) < 400
    join = JaccardJoin(documents(spark, texts), width=4, min_percent=85)
    assert sort_rows(join.groups()) == expected


@pytest.mark.parametrize("percent", [60, 85, 100])
def test_repeated_bucket_refinement_preserves_similar_pairs(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(crowds, "PAIRS_PER_ROW", 0)
    monkeypatch.setattr(crowds, "SHINGLES_PER_BLOCK", 900)
    rng, sets = random.Random(percent), {}
    for n in range(500):
        fields = [(field, rng.randrange(4)) for field in range(5) if rng.random() < 0.9]
        hashes = [
            100 * field + 10 * value + k
            for field, value in fields
            for k in range(field + 1)
        ]
        sets[n] = {h for h in hashes if rng.random() < 0.99} | {
            -n - 1 if n % 9 == 0 else 999
        }
    rows = [(n, n // 2, sorted(hashes)) for n, hashes in sets.items()]
    texts_df = table(
        spark, "text_id bigint, group bigint, shingles array<bigint>", rows
    )
    buckets = {n: set() for n in sets}
    for bucket, text_id, _ in crowds.refine_buckets(texts_df, percent).collect():
        buckets[text_id].add(bucket)
    cross_group_pairs = [(a, b) for a, b in links(sets, percent) if a // 2 != b // 2]
    assert cross_group_pairs and all(
        buckets[a] & buckets[b] for a, b in cross_group_pairs
    )


@pytest.mark.parametrize("shingles_per_block", [crowds.SHINGLES_PER_BLOCK, 1])
def test_parts_are_ordered_rarest_first_for_any_block_size(
    spark, monkeypatch, shingles_per_block
):
    monkeypatch.setattr(crowds, "SHINGLES_PER_BLOCK", shingles_per_block)
    rows = [
        (1, [1, 2, 3, 7, 8]),
        (2, [1, 2, 3, 7, 8, 9]),
        (3, [1, 2, 3]),
        (4, [1, 2, 3]),
        (5, [6]),
    ]
    texts_df = table(spark, "text_id bigint, shingles array<bigint>", rows)
    parts_by_id = dict(crowds._build_ordered_parts(texts_df).collect())
    actual = {
        n: [(p.next, p.weight, p.onward) for p in parts]
        for n, parts in parts_by_id.items()
    }
    rare_and_common = [(2, 2, 5), (3, 3, 3), (3, 0, 0)]
    common_only = [(2, 3, 3), (2, 0, 0)]
    assert actual == {
        1: rare_and_common,
        2: rare_and_common,
        3: common_only,
        4: common_only,
    }
    assert (
        parts_by_id[1] == parts_by_id[2]
        and parts_by_id[1][1].part == parts_by_id[3][0].part != parts_by_id[1][0].part
    )


def test_candidate_filter_has_no_false_negatives_on_long_texts(spark, monkeypatch):
    words = [f"w{n}" for n in range(5200)]
    spans = [(0, 900), (0, 1100), (0, 3500), (0, 4200), (400, 4600), (1000, 5200)]
    texts = [" ".join(words[start:end]) for start, end in spans]
    compared_pairs = []
    original_verify = JaccardJoin._verified

    def record_and_verify(join, pairs):
        compared_pairs.extend(
            frozenset(pair) for pair in pairs.select("a", "b").collect()
        )
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", record_and_verify)
    expected = links({n: shingles(text, 5) for n, text in enumerate(texts)}, 80)
    assert (
        sort_rows(JaccardJoin(documents(spark, texts)).pairs().drop("similarity"))
        == expected
    )
    assert len(set(compared_pairs)) == len(expected) == 3


def test_unrelated_texts_are_shingled_only_for_counts_and_signatures(
    spark, monkeypatch
):
    shingled_count = spark.sparkContext.accumulator(0)
    original_shingle_sets = near_duplicates.shingle_sets

    def counting_shingle_sets(texts, width):
        shingled_count.add(len(texts))
        return original_shingle_sets(texts, width)

    monkeypatch.setattr(near_duplicates, "shingle_sets", counting_shingle_sets)
    texts = [random_text(random.Random(n), 100) for n in range(50)]
    assert JaccardJoin(documents(spark, texts)).pairs().isEmpty()
    assert shingled_count.value == 2 * len(texts)


def test_drops_recent_duplicates_without_losing_distinct_texts(monkeypatch):
    batches = [pa.record_batch({"text_id": [0, n // 2, 0]}) for n in range(40)]

    def get_retained_ids() -> list[int]:
        deduplicated = pa.Table.from_batches(
            near_duplicates._drop_recent_duplicates(batches)
        )
        return sorted(deduplicated["text_id"].to_pylist())

    assert get_retained_ids() == list(range(20))
    monkeypatch.setattr(near_duplicates, "REMEMBERED_TEXTS", 5)
    assert len(get_retained_ids()) > 20 and set(get_retained_ids()) == set(range(20))


@pytest.mark.parametrize(
    "shingles_per_range", [near_duplicates.SHINGLES_PER_RANGE, 100]
)
def test_matches_brute_force_on_sample_corpus(
    spark, sample, monkeypatch, shingles_per_range
):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_RANGE", shingles_per_range)
    sets = {
        row["doc_id"]: shingles(row["text"], 4) for row in stored(sample, "documents")
    }
    assert sort_rows(similar_document_groups(spark, sample)) == groups(sets, 85)


def test_keeps_one_row_per_group_with_null_ids_duplicate_ids_and_conflicting_columns(
    spark,
):
    rows = [
        (None, "same old text", 0),
        (5, "Same old text", 1),
        (5, "Same old text", 1),
        (7, "same old  text", 2),
        (5, "another text", 3),
        (None, "a third", 4),
        (8, None, 5),
        (9, None, 6),
    ]
    docs = table(spark, "doc_id bigint, text string, text_id int", rows)
    join = JaccardJoin(docs)
    assert sort_rows(join.without_duplicates()) == sort_rows([rows[1], *rows[4:]])
    assert sort_rows(join.groups().select("doc_id", "component_id")) == [
        *[(5, 5)] * 3,
        (7, 5),
        (8, 8),
        (9, 9),
        (None, 5),
        (None, None),
    ]


def test_handles_empty_input_and_empty_texts(spark):
    assert JaccardJoin(documents(spark, [])).groups().isEmpty()
    empty_text_join = JaccardJoin(documents(spark, [None, ""]))
    assert sort_rows(empty_text_join.groups()) == [(0, 0, 0, 1), (1, 0, 1, 1)]
