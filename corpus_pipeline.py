"""Build a shuffled, tokenised training dataset from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels. A stage processes the full output of the previous one, and all but the last preserve the
schema of ``docs``, passing extra columns through unchanged regardless of their names. No stage
truncates long texts, and empty input produces empty output.

    spark-submit corpus_pipeline.py <corpus folder> <new output folder>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct, xxhash64

from waybill.llm.bpe import BytePairCodec, encode_documents
from waybill.llm.corpus import read_table, get_tokenizer_path, sanitized_text
from waybill.llm.expressions import column_named
from waybill.llm.mixing import mix_sources, smoothed_weights
from waybill.llm.near_duplicates import JaccardJoin
from waybill.llm.quality import fit_log_ratios, evaluate_quality
from waybill.llm.queries import RANKS_FILE, toxicity_training_labels, trusted_ids
from waybill.llm.toxicity import fit_toxicity, score_toxicity
from waybill.runtime import materialize, release_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents predicted to be toxic.

    The prediction depends only on the text, so duplicate rows are kept or dropped together and
    nulls in other columns have no effect. Null and empty texts score like any text with no toxic
    features.
    """
    model = fit_toxicity(docs, toxicity_training_labels(spark, sf_dir))
    scored_df = score_toxicity(_pack_unused_columns(docs, "text"), model)
    return _restore_columns(scored_df.filter(col("predicted") == 0), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules.

    The rules depend only on the text, so duplicate rows are kept or dropped together and nulls in
    other columns have no effect. Null and empty texts are dropped.
    """
    log_ratios = fit_log_ratios(docs, trusted_ids(spark, sf_dir))
    return _restore_columns(
        evaluate_quality(_pack_unused_columns(docs, "text"), log_ratios).filter("kept"),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% Jaccard similarity on five-word shingles.

    Each cluster keeps its smallest id, with nulls ordered last. Texts that are null or contain no
    words are not clustered and are kept. Rows with the same id and text collapse into one.
    """
    return JaccardJoin(docs, width=5, min_percent=80).without_duplicates()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Null counts as a source. Each row is replicated zero or more times, with the count seeded by its
    id, or by its text if the id is null. Duplicate rows get the same count, and null and empty
    texts are sampled like any other.
    """
    packed_df = _pack_unused_columns(docs, "doc_id", "text", "source")
    return _restore_columns(mix_sources(packed_df, smoothed_weights(docs)), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning its ``doc_id``, ``token_ids``, token count and round-trip flag.

    Null and duplicate ids pass through unchanged. A null or empty text has no tokens.
    """
    codec = BytePairCodec.from_file(get_tokenizer_path(RANKS_FILE))
    hashed_df = docs.select(
        "doc_id", "text", xxhash64(sanitized_text()).alias("expected")
    )
    return encode_documents(
        hashed_df, codec, keep=["doc_id", "expected"], round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (xxhash64("decoded") == col("expected")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_df)
    return final_stage(spark, docs, sf_dir)


def _pack_unused_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Pack unused columns into a struct so that an operator's output cannot overwrite them."""
    unused_columns = [
        column_named(name) for name in docs.columns if name not in required_columns
    ]
    return docs.select(*required_columns, struct(*unused_columns).alias("others"))


def _restore_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    packed_names = packed_df.schema["others"].dataType.names
    return packed_df.select(
        *(
            col("others")[name].alias(name) if name in packed_names else name
            for name in docs.columns
        )
    )


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
