"""Read and write token ids as ORC files sorted by document id.

ORC stores the token ids and their array lengths as run-length encoded integers, and its stripes are
read in parallel. Because the files are sorted, min/max ``doc_id`` statistics prune nearly all
files, stripes and row groups for range filters. Each row group's Bloom filter does the same for
point lookups of absent ids.
"""

import json
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from waybill.functions.literals import array_literal
from waybill.llm import arrays
from waybill.llm.batches import Batches, map_partitions
from waybill.llm.corpus import sanitized_text
from waybill.llm.word_cache import WordCache

# ``shard`` is the file index, and ``offset`` is the document's token offset within that file.
FILE_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)
WORDS_PER_CALL = 256


class _Encoder:
    """Wrapper for a ``tokenizers`` definition, loaded lazily once per Python worker."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._splits_at_spaces = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(token["special"] for token in config["added_tokens"])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        vocabulary = self._tokenizer.get_vocab()
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return WordCache(self._encode_words, token_bytes)

    def _ids(self, text: str | list[str]) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return encoding.ids

    def _encode_words(self, words: list[str]) -> Sequence[int]:
        token_ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            token_ids += self._ids(words[start : start + WORDS_PER_CALL])
        return token_ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._splits_at_spaces:
            return self._cache.encode(texts)
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))


def write_token_files(
    documents: DataFrame,
    output_path: str,
    tokenizer_path: str | Path,
    end_id: int,
    *,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write to a new ``output_path``.

    Documents are sorted by ascending ``doc_id`` within and across files, nulls last. Rows with
    duplicate ids are all written, ordered by text hash. A null or empty text produces only
    ``end_id``, special token strings are encoded as ordinary text, and empty input produces a
    readable empty dataset. Sorting happens before tokenization because texts are smaller than
    their token ids. Input columns other than ``doc_id`` and ``text`` are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = documents.sparkSession.sparkContext.broadcast(_Encoder(definition))

    def encode_partition(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            encoded = encoder.value.encode(batch["text"])
            token_ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            )
            offsets = encoded.offsets.to_numpy() + np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": arrays.to_list_array(offsets, token_ids),
                }
            )
            tokens_written += len(token_ids)

    # The last sort key avoids skew by spreading heavily duplicated rows over several files.
    sorted_documents = documents.select(
        col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        spark_partition_id().alias("origin"),
    ).orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "origin")
    orc_options = {
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 100,
        "orc.row.batch.size": 100,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_partitions(
        sorted_documents.drop("origin"), encode_partition, FILE_SCHEMA
    ).write.options(**orc_options).orc(output_path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for every stored document.

    ``start`` is the document's global token offset. It is derived from per-file token counts
    without shuffling the documents, so filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    documents = spark.read.schema(FILE_SCHEMA).orc(path)
    token_counts = dict(documents.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_sizes = np.array(
        [token_counts.get(shard, 0) for shard in range(max(token_counts, default=0))],
        np.int64,
    )
    shard_offset = array_literal(arrays.sizes_to_offsets(shard_sizes).tolist(), "long")[
        col("shard")
    ]
    return documents.select(
        "doc_id", (shard_offset + col("offset")).alias("start"), "n_tokens", "token_ids"
    )
