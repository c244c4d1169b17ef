"""Tests for each stage of the corpus pipeline, using documents with injected defects."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import random_text, table
from tests.support import sort_rows, collect_tuples
from waybill.llm.corpus import SCHEMAS
from waybill.runtime import materialize

# Column names that the operators also add or use internally.
CONFLICTING_COLUMNS_SCHEMA = "score string, kept int, copy int, others int, row int"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a corpus directory and its IDs by category. The toxic and junk texts are synthetic."""
    rng = random.Random(0)
    clean_texts = [random_text(rng, 120) for _ in range(150)] + [
        random_text(rng, 20_000)
    ]
    texts_by_category = {
        "clean": clean_texts,
        "toxic": [
            f"{random_text(rng, 80)} {insult} {random_text(rng, 9)}"
            for insult in ["moron"] * 25 + ["m0r0n"]
        ],
        "junk": [random_text(rng, 90).replace(" ", "### ") for _ in range(15)]
        + ["again " * 80, "short", "", None],
        "copy": [clean_texts[0]] * 60
        + [f"{text} postscript" for text in clean_texts[:10]],
    }
    labelled = list(
        enumerate(
            (category, text)
            for category, texts in texts_by_category.items()
            for text in texts
        )
    )
    rows = [
        (n, text, None, rng.choice(["web"] * 8 + ["books", None]), None, "x")
        for n, (_, text) in labelled
    ]
    labels = [
        (n, int(category != "junk"), int(category == "toxic"))
        for n, (category, _) in labelled
        if n % 2
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = table(
        spark, f"{SCHEMAS['documents']}, {CONFLICTING_COLUMNS_SCHEMA}", rows + rows[:3]
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, SCHEMAS["labels"], labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir), {
        category: {n for n, (label, _) in labelled if label == category}
        for category in texts_by_category
    }


def test_each_stage_drops_only_the_expected_documents(spark, planted):
    corpus_dir, ids = planted
    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])

    _, non_toxic_ids, high_quality_ids, deduplicated_ids, mixed_ids, encoded_ids = (
        sorted(row.doc_id for row in df.select("doc_id").collect()) for df in results
    )
    assert set(non_toxic_ids) == ids["clean"] | ids["junk"] | ids["copy"]
    assert set(high_quality_ids) == ids["clean"] | ids["copy"]
    assert deduplicated_ids == sorted(ids["clean"])
    assert set(mixed_ids) < set(deduplicated_ids) and len(mixed_ids) == pytest.approx(
        len(deduplicated_ids), rel=0.25
    )
    assert (
        encoded_ids == mixed_ids
        and results[-1].filter("NOT round_trips OR n_tokens < 120").isEmpty()
    )


@pytest.fixture(scope="module")
def odd(spark):
    """Return edge-case rows by name, and a DataFrame of them with the ``repeated`` row twice."""
    rng = random.Random(1)
    shared_text = random_text(rng, 90)
    base_rows = {
        "no id": (None, random_text(rng, 90), "en", "web", 1),
        "no text": (1001, None, "en", "web", 0),
        "empty": (1002, "", "en", "books", 0),
        "long": (1003, random_text(rng, 60_000), None, None, None),
        "repeated": (1004, shared_text, "en", "web", 1),
        "tied": (1005, shared_text, "en", "web", 1),
        "tied without id": (None, shared_text, "en", "web", 1),
    }
    rows = {name: (*base_row, "x", 1, 2, 3, 4) for name, base_row in base_rows.items()}
    rows["all null"] = (None,) * 10
    schema = f"{SCHEMAS['documents']}, {CONFLICTING_COLUMNS_SCHEMA}"
    return rows, table(spark, schema, [*rows.values(), rows["repeated"]])


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.drop_toxic, []),
        (corpus_pipeline.drop_low_quality, ["no text", "empty", "all null"]),
        (corpus_pipeline.drop_near_duplicates, ["repeated", "tied", "tied without id"]),
    ],
)
def test_filters_drop_expected_edge_case_rows(spark, planted, odd, stage, dropped):
    rows, docs = odd
    expected = Counter(collect_tuples(docs)) - Counter(rows[name] for name in dropped)
    assert Counter(collect_tuples(stage(spark, docs, planted[0]))) == expected


def test_mix_leaves_rows_unchanged_and_samples_duplicates_consistently(
    spark, planted, odd
):
    rows, docs = odd
    row_counts = Counter(collect_tuples(corpus_pipeline.mix(spark, docs, planted[0])))
    assert row_counts and set(row_counts) <= set(rows.values())
    assert (
        Counter(
            collect_tuples(corpus_pipeline.mix(spark, docs.union(docs), planted[0]))
        )
        == row_counts + row_counts
    )


def test_encode_retains_all_edge_case_rows(spark, planted, odd):
    _, docs = odd
    encoded_df = corpus_pipeline.encode(spark, docs, planted[0])
    actual_df = encoded_df.selectExpr("doc_id", "n_tokens > 0", "round_trips")
    expected = [(row.doc_id, bool(row.text), True) for row in docs.collect()]
    assert sort_rows(actual_df) == sort_rows(expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, SCHEMAS[name], []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
