"""Generalized linear models over categorical and numeric features.

Training examples with identical features are first aggregated into one weighted row. With binned numeric
features, the few fitting passes run over a table whose size levels off as the data grows. Numeric
coefficients are fitted first, then per-category effects are estimated by backfitting. Effects are stored
in lookup tables and joined back, so categorical features can have any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, lit, log, struct, zeroifnull

from snowloom.operators.joins import join_lookups
from snowloom.sources.scratch import materialize

Family = Literal["binomial", "gaussian"]

BACKFITTING_PASSES = 2
# Shrink each category's effect towards zero, as if it had this many extra examples matching the prediction.
# Binary outcomes carry far less information than continuous ones, so they need a stronger prior.
PRIOR_EXAMPLES = {"binomial": 10, "gaussian": 0.5}

_MIN_PROBABILITY = 1e-9


def round_to_multiple(value: Column, step: float = 0.25) -> Column:
    """Round to the nearest multiple of ``step``, so that similar examples fall into the same bin."""
    return F.round(value / step) * step


def with_prediction(
    train_df: DataFrame,
    scoring_df: DataFrame,
    target_col: str,
    family: Family,
    categorical_cols: Sequence[str] = (),
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Fit on the rows of ``train_df`` with a non-null ``target_col`` and add a ``prediction`` to ``scoring_df``.

    The binomial family predicts the probability of a boolean target; the gaussian family predicts a mean.
    Null is its own category, unseen categories have no effect, and null numeric features are treated as 0.
    """
    # Wrap each category in a struct to make the joins null-safe.
    features = {f"_{name}": struct(name) for name in categorical_cols}
    weighted_df = materialize(
        train_df.where(col(target_col).isNotNull())
        .withColumns(features)
        .groupBy(*features, *numbers)
        .agg(
            avg(col(target_col).cast("double")).alias("label"),
            F.count("*").alias("weight"),
        )
    )
    base_score = _fit_numeric_features(weighted_df, family, numbers)
    effects: dict[str, DataFrame] = {}

    def predict(df: DataFrame) -> DataFrame:
        joined_df = join_lookups(
            df, [(table, [feature]) for feature, table in effects.items()]
        )
        score = sum(
            (zeroifnull(f"{feature}_effect") for feature in effects), base_score
        )
        return joined_df.withColumn(
            "prediction", 1 / (1 + exp(-score)) if family == "binomial" else score
        )

    for feature in list(features) * BACKFITTING_PASSES:
        effects.pop(feature, None)
        effects[feature] = materialize(
            predict(weighted_df)
            .groupBy(feature)
            .agg(_effect(family).alias(f"{feature}_effect"))
        )
    return predict(scoring_df.withColumns(features)).select(
        *scoring_df.columns, "prediction"
    )


def _fit_numeric_features(
    weighted_df: DataFrame, family: Family, numbers: Sequence[str]
) -> Column:
    """Fit the intercept and numeric coefficients and return the linear predictor, or 0 for empty input."""
    count, intercept = weighted_df.agg(
        F.sum("weight"), _apply_link_function(_weighted_mean("label"), family)
    ).first()
    if not count or not numbers:
        return lit(intercept if count else 0.0)
    values = [zeroifnull(name).cast("double") for name in numbers]
    # The ridge penalty keeps the coefficients finite and decreases as the training set grows.
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1 / count, tol=1e-3
    )
    model = regression.fit(
        weighted_df.withColumn("features", array_to_vector(array(*values)))
    )
    return sum(
        (value * float(coef) for value, coef in zip(values, model.coefficients)),
        lit(model.intercept),
    )


def _effect(family: Family) -> Column:
    """Return a group's smoothed mean label minus its mean prediction, both on the link scale."""
    predicted = _weighted_mean("prediction")
    credibility = F.sum("weight") / (F.sum("weight") + PRIOR_EXAMPLES[family])
    return _apply_link_function(
        predicted + credibility * (_weighted_mean("label") - predicted), family
    ) - _apply_link_function(predicted, family)


def _weighted_mean(column: str) -> Column:
    return F.sum(col(column) * col("weight")) / F.sum("weight")


def _apply_link_function(mean: Column, family: Family) -> Column:
    return (
        log((mean + _MIN_PROBABILITY) / (1 - mean + _MIN_PROBABILITY))
        if family == "binomial"
        else mean
    )
