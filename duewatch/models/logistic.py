"""Logistic regression on tree ensemble outputs, for stacking and probability calibration."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import logit, sigmoid
from duewatch.operators.splitting import ClassCounts
from duewatch.schemas import LABEL
from duewatch.settings import DEFAULTS, STACKED

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-6

# Line search cannot reach this gradient tolerance, but one or two further Newton steps can.
_GRADIENT_TOLERANCE = 1e-10
_MAX_NEWTON_STEPS = 8


@dataclass(frozen=True)
class Logistic:
    """A logistic model whose log-odds are ``intercept`` plus the weighted sum of its inputs."""

    intercept: float
    weights: tuple[float, ...]

    def log_odds(self, *inputs: Column) -> Column:
        terms = (
            weight * value for weight, value in zip(self.weights, inputs, strict=True)
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self, *inputs: Column) -> Column:
        return sigmoid(self.log_odds(*inputs))


def fit_combiner(
    df: DataFrame,
    scores: Sequence[Column | str],
    class_counts: ClassCounts,
    c: float = DEFAULTS.combiner_c,
) -> Logistic | None:
    """Fit the stacking combiner on held-out ``scores``, or return None if a class has no rows.

    The fit minimises half the sum of squared weights plus ``c`` times the total log loss. MLlib
    uses the mean loss, so its L2 penalty is divided by the row count.
    """
    if not all(class_counts):
        return None
    inputs = F.array(*scores).alias("inputs")
    examples = df.select(
        inputs, F.col(LABEL).alias("label"), F.lit(1.0).alias("weight")
    )
    return _fit(examples, penalty=1 / (c * sum(class_counts)))


def calibration_input(model_name: str, probability: Column) -> Column:
    """Return the score to calibrate: log-odds for the stacked model, otherwise the probability."""
    return logit(probability) if model_name == STACKED else probability


def fit_calibration(df: DataFrame, score: Column) -> Logistic:
    """Fit a sigmoid calibration of ``score``, using the smoothed targets of Platt (1999).

    MLlib only supports hard labels, so each row is expanded into an overdue example with weight
    ``target`` and an on-time example with weight ``1 - target``.
    """
    scored = df.select(score.alias("score"), (F.col(LABEL) == 1).alias("is_overdue"))
    n_overdue, n_on_time, has_variance = scored.agg(
        F.count_if("is_overdue"),
        F.count_if(~F.col("is_overdue")),
        F.min("score") < F.max("score"),
    ).first()
    pos_target = (n_overdue + 1) / (n_overdue + 2)
    neg_target = 1 / (n_on_time + 2)
    if not (has_variance and n_overdue and n_on_time):
        n_rows = n_overdue + n_on_time
        mean = (
            (n_overdue * pos_target + n_on_time * neg_target) / n_rows
            if n_rows
            else 0.5
        )
        return Logistic(math.log(mean / (1 - mean)), (0.0,))

    target = F.when(F.col("is_overdue"), pos_target).otherwise(neg_target)
    weighted_labels = F.posexplode(F.array(1 - target, target)).alias("label", "weight")
    return _fit(
        scored.select(F.array("score").alias("inputs"), weighted_labels), penalty=0.0
    )


def _fit(examples: DataFrame, penalty: float) -> Logistic:
    estimator = LogisticRegression(
        weightCol="weight",
        family="binomial",
        regParam=penalty,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.col("inputs")))
    )
    return _refine_with_newton(
        np.array([model.intercept, *model.coefficients]), examples, penalty
    )


def _refine_with_newton(
    params: np.ndarray, examples: DataFrame, penalty: float
) -> Logistic:
    """Refine the intercept and weights with Newton steps until the gradient is within tolerance."""
    terms = [F.lit(1.0), *[F.col("inputs")[n] for n in range(len(params) - 1)]]
    ridge = np.diag([0] + [penalty] * (len(params) - 1))
    error = F.col("chance") - F.col("label")
    variance = F.col("chance") * (1 - F.col("chance"))

    def weighted_means(factor: Column) -> Column:
        weight = F.col("weight")
        return F.array(
            *[F.sum(weight * factor * term) / F.sum(weight) for term in terms]
        )

    for _ in range(_MAX_NEWTON_STEPS):
        model = Logistic(float(params[0]), tuple(params[1:].tolist()))
        scored = examples.withColumn("chance", model.probability(*terms[1:]))
        loss_grad, *hessian = scored.agg(
            weighted_means(error), *[weighted_means(variance * t) for t in terms]
        ).first()
        gradient = loss_grad + ridge @ params
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            return model
        params = params - np.linalg.lstsq(hessian + ridge, gradient)[0]
    raise ArithmeticError(
        f"A logistic fit did not converge; its gradient is {gradient}"
    )
