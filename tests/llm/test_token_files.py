"""Tests for ORC token files against tokenizing each full text directly."""

import random
import struct
import zlib
from itertools import accumulate

import pyarrow.orc as orc
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted_records,
    stored,
    table,
)
from tests.support import get_physical_plan, disable_broadcast_joins
from waybill.llm.corpus import get_tokenizer_path
from waybill.llm.queries import TOKENIZER_FILE, token_file_checksums
from waybill.llm.token_files import read_token_files, write_token_files


def encode_texts(texts, tokenizer_file: str = TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_texts_are_written_in_order(spark, tmp_path, name):
    output_path = str(tmp_path / "tokens")
    with disable_broadcast_joins(spark):
        write_token_files(
            documents(spark, EDGE_CASE_TEXTS).repartition(3),
            output_path,
            get_tokenizer_path(name),
            0,
        )
    rows = collect_sorted_records(read_token_files(spark, output_path))
    expected = encode_texts(EDGE_CASE_TEXTS, name)
    assert [row["token_ids"] for row in rows] == expected
    assert [row["start"] for row in rows] == [0, *accumulate(map(len, expected))][:-1]

    files = sorted(tmp_path.glob("tokens/*.orc"))
    doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and doc_ids == list(range(len(EDGE_CASE_TEXTS)))


def test_sample_corpus_checksums_match_reference(spark, sample):
    docs = sorted(stored(sample, "documents"), key=lambda row: row["doc_id"])
    expected, start = [], 0
    for row, token_ids in zip(docs, encode_texts(row["text"] for row in docs)):
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((row["doc_id"], start, len(token_ids), checksum))
        start += len(token_ids)
    assert sorted(token_file_checksums(spark, sample).collect()) == expected


def test_indexes_and_bloom_filters_prune_reads(spark, tmp_path):
    rng = random.Random(0)
    output_path = str(tmp_path / "tokens")
    docs = table(
        spark,
        "doc_id bigint, text string",
        [(2 * n, random_text(rng, 40)) for n in range(8000)],
    )
    write_token_files(
        docs, output_path, get_tokenizer_path(TOKENIZER_FILE), 0, stripe_bytes=1 << 16
    )
    assert max(orc.ORCFile(file).nstripes for file in tmp_path.glob("tokens/*.orc")) > 1

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = read_token_files(spark, output_path).filter(f"doc_id = {doc_id}")
        assert len(filtered_df.collect()) == (
            doc_id % 2 == 0
        ) and "Exchange" not in get_physical_plan(filtered_df)
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000 and count_scanned_rows(5001) == 0


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(
    spark, tmp_path
):
    docs = table(
        spark,
        "doc_id int, text string, offset string",
        [(None, "a", "x"), (4, "b c"), (4, "b c"), (-1, None)],
    )
    for name, input_df, expected in [
        ("odd", docs, [(-1, 0, 1), (4, 1, 3), (4, 4, 3), (None, 7, 2)]),
        ("none", docs.limit(0), []),
    ]:
        write_token_files(
            input_df, f"{tmp_path}/{name}", get_tokenizer_path(TOKENIZER_FILE), 0
        )
        actual_df = read_token_files(spark, f"{tmp_path}/{name}").drop("token_ids")
        assert actual_df.orderBy("start").collect() == expected
