"""Toxicity classification on deobfuscated text.

A few abusive words make a text toxic regardless of its length. The model is therefore a logistic
regression over word and prefix features (*cues*) with no length normalization and with sparse,
non-negative weights, so benign text can neither raise nor dilute a score.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, when, xxhash64

from waybill.llm import arrays
from waybill.llm.batches import Batches, map_partitions, with_arrow_columns
from waybill.llm.corpus import sample_labelled_documents, sanitized_text
from waybill.llm.deobfuscation import (
    deobfuscate,
    fit_character_model,
    deobfuscate_batch,
)
from waybill.runtime import materialize

logger = logging.getLogger(__name__)

STEM_LENGTHS = (4, 5, 6, 7)
# Cap on a feature's term frequency within one text.
SATURATION = 3
# Feature selection thresholds: minimum odds ratio for toxicity and minimum log-likelihood ratio.
MIN_ODDS_RATIO = 3.0
MIN_EVIDENCE = 3.0
L1_PENALTY = 0.25
TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A character model and per-feature log-odds weights. A trailing space marks a whole word."""

    character_model: np.ndarray
    cues: pa.Array
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text in a batch is toxic."""
        text_idx, feature_idx, counts = _extract_features(
            deobfuscate_batch(texts, self.character_model), self.cues
        )[1:]
        return _sigmoid(
            self.intercept
            + np.bincount(text_idx, self.weights[feature_idx] * counts, len(texts))
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> ToxicityModel:
    """Fit the character model on all ``documents`` and the classifier on the labelled ones.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 clean; rows with a null are ignored). At
    most ``max_labelled`` ids are sampled, with one text each, which also bounds the feature count
    and the training data collected to the driver. Duplicate texts count once. If either class is
    missing, a warning is logged and the returned model scores every text near 0.
    """
    character_model = fit_character_model(documents)
    grouped = sample_labelled_documents(documents, labels, max_labelled).groupBy(
        "doc_id", "label"
    )
    deduplicated = grouped.agg(F.min("text").alias("text")).drop("doc_id").distinct()
    sample = materialize(
        deobfuscate(deduplicated, character_model).select("restored", "label")
    )
    toxic_rate = sample.agg(avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        logger.warning(
            "The documents lack toxic or clean examples, so no text will be flagged"
        )
        return ToxicityModel(
            character_model, pa.array([], pa.string()), np.zeros(0), -np.inf
        )

    features = _select_features(sample, toxic_rate)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        text_idx, feature_idx, counts = _extract_features(texts, features)[1:]
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return [
            arrays.to_list_array(offsets, feature_idx),
            arrays.to_list_array(offsets, counts),
        ]

    schema = "cues array<bigint>, counts array<bigint>"
    keyed = sample.withColumn("key", xxhash64("restored", "label"))
    examples = with_arrow_columns(
        keyed, col("restored"), vectorize, schema, ["key", "label"]
    )
    weights, intercept = _fit_weights(examples.toArrow().sort_by("key"), len(features))
    return ToxicityModel(
        character_model, features.filter(weights > 0), weights[weights > 0], intercept
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    ``keep`` lists the input columns to retain and defaults to all of them. The score depends only
    on the full ``text``, so duplicate rows get the same score. A null or empty text gets the
    model's minimum score. Empty input returns no rows. Existing columns with the same names as the
    added ones are overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    scored = with_arrow_columns(
        documents,
        sanitized_text(),
        lambda texts: [broadcast_model.value.scores(texts)],
        "score double",
        keep,
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _extract_features(texts: pa.Array, features: pa.Array | None = None) -> tuple:
    """Return the features and sparse (text index, feature index, count) arrays sorted by text.

    ``features`` defaults to every feature found in ``texts``.
    """
    words = arrays.find_words(texts, arrays.LOWER_ALPHANUMERIC_MASK)
    vocabulary, word_idx = words.distinct()
    forms = list(_word_forms(vocabulary))
    if features is None:
        features = pa.concat_arrays(forms).drop_null().unique()
    text_idx = arrays.list_parent_indices(words.bounds)
    stride = max(len(features), 1)
    matches = []
    for form in forms:
        feature_idx = pc.index_in(form, features).fill_null(-1).to_numpy()[word_idx]
        matches.append(
            text_idx[feature_idx >= 0] * stride + feature_idx[feature_idx >= 0]
        )
    flat_idx, counts = np.unique(np.concatenate(matches), return_counts=True)
    return (
        features,
        flat_idx // stride,
        flat_idx % stride,
        np.minimum(counts, SATURATION),
    )


def _word_forms(words: pa.Array) -> Iterator[pa.Array]:
    yield pc.binary_join_element_wise(words, "", " ")
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _select_features(sample: DataFrame, toxic_rate: float) -> pa.Array:
    """Select features that occur in significantly more toxic texts than expected by chance."""

    def count_document_frequencies(batches: Batches) -> Batches:
        for batch in batches:
            features, text_idx, feature_idx, _ = _extract_features(batch["restored"])
            is_toxic = batch["label"].to_numpy()[text_idx] == 1
            n_toxic, n_clean = (
                np.bincount(feature_idx[mask], minlength=len(features))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch({"cue": features, "toxic": n_toxic, "clean": n_clean})

    n_toxic, n_clean = col("toxic"), col("clean")

    def llr_term(observed: Column, prior: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (prior * (n_toxic + n_clean)))
        ).otherwise(0)

    selected_features = (
        map_partitions(
            sample, count_document_frequencies, "cue string, toxic bigint, clean bigint"
        )
        .groupBy("cue")
        .agg(F.sum(n_toxic).alias("toxic"), F.sum(n_clean).alias("clean"))
        .filter(n_toxic > 1)
        .filter(n_toxic * (1 - toxic_rate) >= MIN_ODDS_RATIO * n_clean * toxic_rate)
        .filter(
            llr_term(n_toxic, toxic_rate) + llr_term(n_clean, 1 - toxic_rate)
            >= MIN_EVIDENCE
        )
    )
    return pa.array(sorted(row.cue for row in selected_features.collect()), pa.string())


def _fit_weights(examples: pa.Table, n_features: int) -> tuple[np.ndarray, float]:
    """Fit an L1-regularized logistic regression with non-negative weights using projected Adam."""
    labels = examples["label"].to_numpy()
    text_idx = pc.list_parent_indices(examples["cues"].combine_chunks()).to_numpy()
    feature_idx, counts = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cues", "counts")
    )
    params, first_moment, second_moment = np.zeros((3, n_features + 1))
    params[-1] = np.log(labels.mean() / (1 - labels.mean()))
    for step in range(1, TRAINING_STEPS + 1):
        error = (
            _sigmoid(
                params[-1]
                + np.bincount(text_idx, params[feature_idx] * counts, len(labels))
            )
            - labels
        )
        gradient = np.append(
            np.bincount(feature_idx, error[text_idx] * counts, n_features) + L1_PENALTY,
            error.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        params -= (
            0.3
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 0.1)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
