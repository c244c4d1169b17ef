"""Corpus table schemas and data access helpers shared by several operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, make_valid_utf8, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which should have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir) / filename


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_ids: int
) -> DataFrame:
    """Return a training sample of up to ``max_ids`` ids, with ``doc_id``, ``text`` and ``label``.

    ``labels`` must have ``doc_id`` and ``label``. Rows with a null in either, or with no matching
    document, are ignored, and the highest label per id is used. Ids are selected by hash, so the
    sample is deterministic. Its size is bounded, so it is broadcast to avoid shuffling text.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
