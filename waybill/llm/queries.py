"""Queries that run each operator with production settings over a full table of a corpus folder."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    max_by,
    sha2,
    size,
    sort_array,
    transform,
)

from waybill.llm.batches import Batches, map_partitions, with_arrow_columns
from waybill.llm.bpe import BytePairCodec, encode_documents
from waybill.llm.conversation_repair import repair_conversations, build_repair_report
from waybill.llm.corpus import read_table, get_tokenizer_path
from waybill.llm.decontamination import Decontaminator
from waybill.llm.licenses import scan_licenses
from waybill.llm.mixing import mix_sources, smoothed_weights
from waybill.llm.near_duplicates import JaccardJoin
from waybill.llm.quality import fit_log_ratios, evaluate_quality
from waybill.llm.token_files import read_token_files, write_token_files
from waybill.llm.toxicity import fit_toxicity, score_toxicity
from waybill.llm.vector_search import top_inner_products
from waybill.runtime import new_work_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a ``doc_id`` is in the fold held out for toxicity evaluation."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def toxicity_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``label`` of the documents that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return labels.select("doc_id", col("toxic").alias("label"))


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return (
        read_table(spark, folder, "labels").filter(col("quality") == 1).select("doc_id")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    documents = read_table(spark, folder, "documents")
    return mix_sources(documents, smoothed_weights(documents))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, toxicity_training_labels(spark, folder))
    scored = score_toxicity(documents, model, keep=["doc_id"])
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    evaluated = evaluate_quality(
        documents, fit_log_ratios(documents, trusted_ids(spark, folder))
    )
    return evaluated.select(*evaluated.drop("text", "log_ratio").columns, "log_ratio")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences that each document mentions or grants."""
    return scan_licenses(read_table(spark, folder, "documents"))


def token_file_checksums(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = output_dir or new_work_dir(spark, "tokens")
    documents = read_table(spark, folder, "documents")
    write_token_files(
        documents, output_dir, get_tokenizer_path(TOKENIZER_FILE), end_id=0
    )

    def compute_checksums(token_ids: pa.ListArray) -> list[np.ndarray]:
        end_offsets = np.cumsum(token_ids.value_lengths().to_numpy())
        ids_per_doc = np.split(
            token_ids.flatten().to_numpy().astype("<u4"), end_offsets[:-1]
        )
        return [np.fromiter(map(zlib.crc32, ids_per_doc), np.int64)]

    tokens = read_token_files(spark, output_dir)
    keep_cols = ["doc_id", "start", "n_tokens"]
    return with_arrow_columns(
        tokens, col("token_ids"), compute_checksums, "ids_crc32 bigint", keep_cols
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten inner-product matches for each vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by at least 85% Jaccard similarity of their four-word shingles."""
    return JaccardJoin(
        read_table(spark, folder, "documents"), width=4, min_percent=85
    ).groups()


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the decoded text."""
    codec = BytePairCodec.from_file(get_tokenizer_path(RANKS_FILE))
    documents = read_table(spark, folder, "documents")
    token_ids_str = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encode_documents(documents, codec, keep=["doc_id"], round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matched items."""
    decontaminator = Decontaminator(read_table(spark, folder, "benchmark"), width=10)
    item_ids_str = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontaminator.scan(
        read_table(spark, folder, "documents"), keep=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_str, 256).alias("items_sha256"),
        "contaminated",
    )


def audit_conversations(messages: DataFrame) -> DataFrame:
    """Return each conversation's repair report, with a digest of its repaired ``role:text`` lines.

    Partial SHA-256 digests cannot be merged, so a long conversation's segments are hashed in order.
    """
    lines = transform(
        "repaired", lambda message: concat_ws(":", message["role"], message["text"])
    )
    segments = repair_conversations(messages).withColumn(
        "repaired", array_join(lines, "\n")
    )

    split_segments = segments.filter(~col("whole")).repartition("conv_id")
    sorted_segments = split_segments.sortWithinPartitions("conv_id", "segment")
    unsplit_digests = segments.filter("whole").withColumn(
        "repaired", sha2("repaired", 256)
    )
    digests = unsplit_digests.union(
        map_partitions(sorted_segments, _running_digests, split_segments.schema)
    )
    return build_repair_report(
        digests, max_by("repaired", "segment").alias("repaired_sha256")
    )


def _running_digests(segments: Batches) -> Batches:
    """Replace each segment's ``repaired`` lines with the running digest of its conversation."""
    current_conv_id = object()
    hasher = hashlib.sha256()
    separator = b""
    for batch in segments:
        digests = []
        for conv_id, lines in zip(
            batch["conv_id"].to_pylist(), batch["repaired"].to_pylist()
        ):
            if conv_id != current_conv_id:
                current_conv_id = conv_id
                hasher = hashlib.sha256()
                separator = b""
            if lines:
                hasher.update(separator + lines.encode())
                separator = b"\n"
            digests.append(hasher.hexdigest())
        yield batch.set_column(
            batch.column_names.index("repaired"), "repaired", pa.array(digests)
        )
