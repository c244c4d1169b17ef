"""Additive models over high-cardinality factors, fitted by aggregation and stored as a table.

There is one effect per courier, site or customer, so the model grows with the data. It is never
collected to the driver: fitting uses one ``groupBy`` per factor and prediction one join per factor.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, isnotnull, lit, log

from waybill.operators.joins import HotKeys, join_lookup, resolve_keys
from waybill.operators.shaping import union_labeled
from waybill.runtime import materialize
from waybill.sources.tables import StoredTable


class LinkFunction(NamedTuple):
    """A link function and its inverse, mapping between expected outcomes and additive scores."""

    to_score: Callable[[Column], Column]
    to_outcome: Callable[[Column], Column]


IDENTITY_LINK = LinkFunction(lambda mean: mean, lambda score: score)
LOGIT_LINK = LinkFunction(
    lambda p: log(p / (1 - p)), lambda score: 1 / (1 + exp(-score))
)

# Keeps the log-odds intercept finite when all training outcomes are the same.
_INTERCEPT_PRIOR_WEIGHT = 1e-3


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus one effect per level of each BIGINT column in ``factors``.

    Factors are fitted in the order given, each to the residuals of the previous ones. Every level
    is smoothed with ``prior_rows`` pseudo-observations at the expected outcome, which shrinks the
    effects of rare levels toward zero. Null and unseen levels have no effect.
    """

    table: StoredTable
    factors: Sequence[str]
    scale: LinkFunction
    prior_rows: float

    def fit(self, df: DataFrame, outcome: Column) -> None:
        """Fit and save the model. ``df`` is scanned once per factor."""
        scored = df.select(
            *self.factors, outcome.alias("outcome"), lit(0.0).alias("score")
        )
        (intercept,) = scored.agg(self._effect(_INTERCEPT_PRIOR_WEIGHT)).first()
        scored = scored.withColumn("score", lit(intercept).cast("double"))

        effects = {}
        for factor in self.factors:
            by_level = scored.filter(isnotnull(factor)).groupBy(factor)
            level_effects = materialize(by_level.agg(self._effect(self.prior_rows)))
            effects[factor] = level_effects.withColumnRenamed(factor, "level")
            scored = (
                join_lookup(scored, level_effects, factor, hot=HotKeys(df, factor))
                .withColumn("score", col("score") + coalesce("effect", lit(0.0)))
                .drop("effect")
            )
        self.table.replace(
            union_labeled(effects, "factor"), notes={"overall": intercept}
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's prediction as ``output_col``.

        Return no rows if the model was trained on an empty dataset.
        """
        intercept = self.table.notes()["overall"]
        stored_effects = self.table.read()
        effects = {
            factor: stored_effects.filter(col("factor") == factor)
            .select("level", "effect")
            .toDF(factor, f"_{factor}_effect")
            for factor in self.factors
        }
        score = lit(intercept).cast("double")
        for factor in self.factors:
            score += coalesce(f"_{factor}_effect", lit(0.0))
        predictions = resolve_keys(df, effects).select(
            *df.columns, self.scale.to_outcome(score).alias(output_col)
        )
        return predictions.filter(lit(intercept is not None))

    def _effect(self, prior_weight: float) -> Column:
        expected = avg(self.scale.to_outcome(col("score")))
        smoothed = (F.sum("outcome") + expected * prior_weight) / (
            count("*") + prior_weight
        )
        return (self.scale.to_score(smoothed) - self.scale.to_score(expected)).alias(
            "effect"
        )
