"""Fit linear models on rows with a ``label`` and use them to score every row.

Callers set ``label`` to null on all rows that must be excluded from training. This is the only
safeguard against future outcomes leaking into the features and the fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from stockyard.functions.numbers import coalesce_zero
from stockyard.operators.joins import attach
from stockyard.sources.scratch import materialize

NUM_FOLDS = 5
# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
_REG_PARAM = 1e-4


def with_target_encoding(
    rows: DataFrame, keys: Sequence[str], fold_by: str, prior_rows: float = 20.0
) -> DataFrame:
    """Target-encode each key as ``<key>_effect``: its mean label minus the global mean.

    This replaces one-hot encoding for high-cardinality keys such as customer or carrier. The effect
    is shrunk toward 0 with a pseudo-count of ``prior_rows``, and is 0 for an unseen key.
    Labelled rows are encoded out-of-fold to avoid target leakage.
    """
    fold = when(col("label").isNull(), NUM_FOLDS).otherwise(
        pmod(xxhash64(fold_by), lit(NUM_FOLDS))
    )
    rows = materialize(rows.withColumn("fold", fold))
    global_mean = rows.agg(avg("label")).first()[0] or 0.0

    encoded = rows
    for key in keys:
        key_window = Window.partitionBy(key)
        oof_residual_sum = F.sum("excess").over(key_window) - col("excess")
        oof_count = F.sum("labelled").over(key_window) - col("labelled")
        effects = (
            rows.groupBy(key, "fold")
            .agg(
                coalesce_zero(F.sum(col("label") - global_mean)).alias("excess"),
                count("label").alias("labelled"),
            )
            .select(
                key,
                "fold",
                (oof_residual_sum / (oof_count + prior_rows)).alias(f"{key}_effect"),
            )
        )
        encoded = attach(encoded, effects, [key, "fold"], "left").fillna(
            0.0, [f"{key}_effect"]
        )
    return materialize(encoded.drop("fold"))


def fit_linear(rows: DataFrame, features: Sequence[Column]) -> Column:
    """Fit a linear regression and return a prediction expression clipped to the ``label`` range."""
    min_label, max_label = rows.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    score = _fit_linear_score(
        LinearRegression(solver="normal", regParam=_REG_PARAM), rows, features
    )
    return least(greatest(score, lit(min_label)), lit(max_label))


def fit_logistic(rows: DataFrame, features: Sequence[Column]) -> Column:
    """Fit a logistic regression and return an expression for the probability of ``label`` = 1."""
    labelled_count, positive_count = rows.agg(
        count("label"), coalesce_zero(F.sum("label"))
    ).first()
    if positive_count in (0, labelled_count):
        return lit((positive_count + 1) / (labelled_count + 2))
    log_odds = _fit_linear_score(
        LogisticRegression(regParam=_REG_PARAM, tol=1e-5), rows, features
    )
    return 1 / (1 + exp(-log_odds))


def _fit_linear_score(estimator, rows: DataFrame, features: Sequence[Column]) -> Column:
    """Fit the estimator and return its linear score as column arithmetic, which allows codegen."""
    numeric_features = [feature.cast("double") for feature in features]
    training = rows.where("label IS NOT NULL").select(
        "label", array_to_vector(array(*numeric_features)).alias("features")
    )
    model = estimator.fit(training)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), numeric_features)
    )
    return sum(terms, lit(model.intercept))
