"""Source mixing to target weights by Poisson resampling, using only DataFrame functions.

A source is upsampled if its target share exceeds its share of the corpus, and downsampled if it is
lower. Each document's copy count is drawn from a Poisson distribution whose mean is the sampling
rate of its source. The draw uses a hash of the document id, so it needs no ranking within a source
and is deterministic across runs and task retries.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from waybill.llm.expressions import pack_row, unpack_row
from waybill.operators.joins import join_lookup
from waybill.operators.shaping import COPIES_PER_BLOCK, repeat_rows
from waybill.runtime import materialize

# Counts further from the mean have a probability below the resolution of the hash.
TAIL_DEVIATIONS = 10


def smoothed_weights(
    documents: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> DataFrame:
    """Compute a ``weight`` per ``source`` as its total size raised to ``exponent``.

    An exponent of 1 gives proportional weights, and 0 gives uniform weights.
    """
    sizes = _source_sizes(documents, size).filter(col("size") > 0)
    return sizes.select("origin.source", F.pow("size", lit(exponent)).alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and pseudo-randomly shuffle documents, adding ``copy`` and ``shuffle_key``.

    In expectation, the output is ``epochs`` times the size of the corpus and is split in proportion
    to the ``weight`` of each ``source``. ``size`` measures a document, for example in tokens. It
    defaults to 1 per document, and a null size counts as 0.

    Null is treated as a regular source. Sources without a positive, finite weight are dropped,
    weights without documents are ignored, and multiple weights for a source are summed. Rows with
    a null ``doc_id`` are sampled by their ``text``. Rows with the same id each get that id's copy
    count. Empty input yields empty output. Null and empty texts are sampled normally, and existing
    ``copy`` or ``shuffle_key`` columns are overwritten.
    """
    if isinstance(weights, Mapping):
        columns = [
            pa.array(weights.keys(), pa.string()),
            pa.array(weights.values(), pa.float64()),
        ]
        weights = documents.sparkSession.createDataFrame(
            pa.table(columns, ["source", "weight"])
        )
    rates = materialize(
        _compute_sampling_rates(_source_sizes(documents, size), weights, epochs)
    )

    doc_hash = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    packed = documents.select(
        pack_row(), _source_join_key(), doc_hash.alias("identity")
    )
    uniform = shiftrightunsigned("identity", 11) / 2.0**53
    sampled = join_lookup(packed, _build_poisson_cdfs(rates), "origin", "inner").select(
        "row",
        "identity",
        _inverse_cdf(uniform, col("fewest"), col("cumulative")).alias("copies"),
    )

    # Avoid skew: the few tasks that read a small, heavily upsampled source must not write all of
    # its copies.
    has_high_rate = not rates.filter(col("rate") > COPIES_PER_BLOCK).isEmpty()
    copies = repeat_rows(
        sampled, "copies", "copy", spread_by="identity" if has_high_rate else None
    )
    keyed = copies.select(
        "row", "copy", xxhash64("identity", "copy").alias("shuffle_key")
    )
    # Break ties by input partition to spread large runs of identical rows across tasks.
    shuffled = keyed.withColumn("tie", spark_partition_id()).orderBy(
        "shuffle_key", "tie"
    )
    return unpack_row(shuffled.drop("tie"))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _source_sizes(documents: DataFrame, size: Column | None) -> DataFrame:
    doc_size = lit(1.0) if size is None else size.cast("double")
    return documents.groupBy(_source_join_key()).agg(F.sum(doc_size).alias("size"))


def _compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, epochs: float
) -> DataFrame:
    """Compute the expected number of copies per document for each weighted source."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    targets = valid_weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(sizes.filter(col("size") > 0).join(targets, "origin", "left"))
    size_per_weight = sources.agg(F.sum("size") / F.sum("weight")).first()[0] or 0.0
    rates = sources.select(
        "origin", (epochs * size_per_weight * col("weight") / col("size")).alias("rate")
    )
    return rates.filter(col("rate") > 0)


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF table per source: ``cumulative`` covers the counts from ``fewest`` up.

    To avoid underflow, probabilities are computed in log space from the ratio ``rate / count``
    between consecutive terms. Table length grows with the square root of the rate.
    """
    half_width = TAIL_DEVIATIONS * (sqrt("rate") + 1)
    counts = sequence(
        greatest(floor(col("rate") - half_width), lit(0)),
        ceil(col("rate") + half_width),
    )
    source_window = Window.partitionBy("origin")
    running_window = source_window.orderBy("count")
    ratio = col("rate") / greatest("count", lit(1))
    return materialize(
        rates.withColumn("count", explode(counts))
        .withColumn("logarithm", F.sum(log(ratio)).over(running_window))
        .withColumn(
            "mass", exp(col("logarithm") - F.max("logarithm").over(source_window))
        )
        .withColumn(
            "chance",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("origin")
        .agg(
            F.min("count").alias("fewest"),
            sort_array(collect_list("chance")).alias("cumulative"),
        )
    )


def _inverse_cdf(uniform: Column, min_count: Column, cdf: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``uniform``."""
    return min_count + F.size(F.filter(cdf, lambda probability: probability <= uniform))
