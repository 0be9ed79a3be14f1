"""Regression on high-cardinality categorical features, such as routes.

A prediction is the global mean plus one effect per grouping. Each grouping is fitted to the residuals
of the previous ones, and effects estimated from few rows are shrunk toward zero. With groupings ordered
from coarse to fine, a rare or unseen route falls back to its zone and area effects.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit

from tripmart.execution import materialize
from tripmart.operators.joins import broadcast_if_small


class Grouping(NamedTuple):
    """Grouping columns, with one effect per group. An effect estimated from ``prior_rows`` rows is shrunk by half."""

    columns: tuple[str, ...]
    prior_rows: float


@dataclass(frozen=True)
class EffectsModel:
    """A global mean and one lookup table per grouping, holding its key columns and ``effect``."""

    mean: float
    effects: tuple[DataFrame, ...] = ()

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as the column ``output_col``."""
        joined, terms = rows, [lit(self.mean)]
        for index, lookup in enumerate(self.effects):
            effect_col = f"_effect_{index}"
            joined = joined.join(
                lookup.withColumnRenamed("effect", effect_col),
                lookup.columns[:-1],
                "left",
            )
            terms.append(coalesce(effect_col, lit(0.0)))
        return joined.select(*rows.columns, sum(terms[1:], terms[0]).alias(output_col))


def fit_effects(
    rows: DataFrame,
    target: Column,
    groupings: Sequence[Grouping],
    logistic: bool = False,
) -> EffectsModel:
    """Fit a model to a finite target in one scan of ``rows``. Empty input gives a model that predicts 0.

    A ``logistic`` model takes a target of 0 or 1 and predicts its log odds. Each effect is then one
    Newton step on the log loss, as in gradient boosting.
    """
    group_cols = dict.fromkeys(
        name for grouping in groupings for name in grouping.columns
    )
    stats = materialize(
        rows.groupBy(*group_cols).agg(
            F.count("*").alias("size"), F.sum(target).alias("total")
        )
    )
    total, count = (
        value or 0 for value in stats.selectExpr("sum(total)", "sum(size)").first()
    )
    model = EffectsModel(
        math.log((total + 1) / (count - total + 1))
        if logistic
        else total / max(count, 1)
    )

    prediction = probability(col("so_far")) if logistic else col("so_far")
    hessian = col("size") * prediction * (1 - prediction) if logistic else col("size")
    for grouping in groupings:
        effect = F.sum(col("total") - col("size") * prediction) / (
            F.sum(hessian) + grouping.prior_rows
        )
        lookup = (
            model.predict(stats, "so_far")
            .groupBy(*grouping.columns)
            .agg(effect.alias("effect"))
        )
        model = EffectsModel(
            model.mean, (*model.effects, broadcast_if_small(materialize(lookup)))
        )
    return model


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))
