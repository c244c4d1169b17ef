"""Test the BPE transducer against tiktoken, and the streaming decoder against one-shot decoding."""

import base64
import random
from functools import cache
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted_records,
    stored,
    table,
)
from waybill.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    pretokenize,
)
from waybill.llm.corpus import get_tokenizer_path
from waybill.llm.queries import RANKS_FILE, token_round_trip
from waybill.llm.transducers import MergeTransducer, Utf8StreamDecoder
from waybill.llm.word_cache import SPLIT_PATTERN, WordCache

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
CHARACTERS = "aabelnrst'' \n\t\x1f\u0085  　.,-=01é²ß日本語ий🙂\u088f\U00011de0"


@cache
def ranks_of(name: str) -> dict[bytes, int]:
    lines = map(bytes.split, get_tokenizer_path(name).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def both_codecs(name: str) -> tuple[BytePairCodec, tiktoken.Encoding]:
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks_of(name), special_tokens={}
    )
    return BytePairCodec.from_file(get_tokenizer_path(name)), reference


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@HYPOTHESIS_SETTINGS
@given(texts=st.lists(st.text(CHARACTERS, max_size=60), min_size=1, max_size=5))
def test_token_ids_match_tiktoken_and_round_trip(name, texts):
    codec, reference = both_codecs(name)
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == texts


@pytest.mark.parametrize(
    "kind, example", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(kind, example):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    class_members = {
        char for char in characters if len(pretokenize(example + char)) == 1
    }
    assert class_members == set(bytes(matcher.encode_ordinary(characters)).decode())


def test_short_strings_match_tiktoken_with_small_transition_cache():
    transducer = MergeTransducer(ranks_of(RANKS_FILE), 50)
    reference = both_codecs(RANKS_FILE)[1]
    words = [
        "".join(letters) for n in range(1, 7) for letters in product("aesl", repeat=n)
    ]
    words += [symbol * n for symbol in ("-", "=", "0", "ÃÂ") for n in range(1, 200, 7)]
    assert [transducer.encode([word.encode()]) for word in words] == [
        *map(reference.encode_ordinary, words)
    ]


def test_lookahead_is_bounded_on_long_input():
    transducer = MergeTransducer(ranks_of(RANKS_FILE))
    transducer.encode(
        [b"a" * 50_000, random_text(random.Random(0), 5000).replace(" ", "").encode()]
    )
    assert max(map(len, transducer._transitions)) < 20


def test_rejects_invalid_bpe_vocabulary():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="not a merge"):
        MergeTransducer({**byte_ranks, b"abc": 256})
    with pytest.raises(ValueError, match="every byte"):
        MergeTransducer({b"a": 0})


def test_word_cache_eviction_preserves_results():
    word_cache = WordCache(
        lambda words: list("".join(words).encode()), np.ones(256, int), max_bytes=2000
    )
    for seed in range(20):
        text = random_text(random.Random(seed), 50)
        assert word_cache.encode(pa.array(["", text])).to_pylist() == [
            [],
            list(text.encode()),
        ]
    assert len(word_cache._words) < 150


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xff"
            ),
            max_size=4,
        )
    )
)
def test_chunked_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.finish()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_decode_stream_emits_character_on_its_last_token():
    codec, reference = both_codecs(RANKS_FILE)
    single_token_chunks = ([token] for token in reference.encode_ordinary("a🙂b"))
    assert list(codec.decode_stream(single_token_chunks)) == ["a", "", "🙂", "b", ""]


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    codec, reference = both_codecs(RANKS_FILE)
    docs = documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "'old' AS token_ids", "NULL AS decoded"
    )
    rows = collect_sorted_records(
        decode_documents(encode_documents(docs, codec), codec)
    )
    assert [row["token_ids"] for row in rows] == [
        reference.encode_ordinary(t or "") for t in EDGE_CASE_TEXTS
    ]
    assert [row["decoded"] for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]
    assert encode_documents(docs.limit(0), codec).isEmpty()

    invalid_df = table(
        spark,
        "doc_id int, token_ids array<int>",
        [(0, None), (None, [64, None, -3, 10**6, 172])],
    )
    assert [
        row["decoded"]
        for row in collect_sorted_records(decode_documents(invalid_df, codec))
    ] == ["", "a" + "�" * 4]


def test_sample_corpus_digests_match_tiktoken(spark, sample):
    expected = []
    for row in stored(sample, "documents"):
        token_ids = both_codecs(RANKS_FILE)[1].encode_ordinary(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert sorted(token_round_trip(spark, sample).collect()) == sorted(expected)
