"""Model explainability: per-transaction attributions, feature importance and per-round loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.evaluation.areas import roc_areas
from duewatch.evaluation.ranking import unpivot_model_scores
from duewatch.functions.arithmetic import zero_if_null
from duewatch.functions.payment import risk_band, risk_score
from duewatch.models.bundle import Classifier, ModelBundle
from duewatch.models.trees import TreeEnsemble, as_matrix, expit
from duewatch.operators.quantiles import exact_medians
from duewatch.runtime import materialize, create_small_df, repartition_if_needed
from duewatch.schemas import FEATURES, LABEL
from duewatch.settings import HIGH_FROM

_TIE_TOLERANCE = 1e-12


def top_reasons(
    transactions: DataFrame,
    bundle: ModelBundle,
    keep: Sequence[str] = ("transaction_id",),
    top_k: int = 3,
) -> DataFrame:
    """Return the features that most increase the margin of each High or Very High risk transaction.

    Each ``contribution`` is computed by :func:`make_explainer` against a baseline made of the lower
    median of every feature. Ties are broken by the model's feature order.
    """
    names = bundle.feature_names
    inputs = _select_model_inputs(transactions, bundle, keep)
    explainer = make_explainer(bundle.classifier, _median_baseline(inputs, names))

    @F.arrow_udf("array<struct<feature: string, contribution: double>>")
    def get_top_contributions(*columns: pa.Array) -> pa.Array:
        features, values = _top_k_features(explainer(as_matrix(columns)), top_k)
        entries = pa.StructArray.from_arrays(
            [pa.array(names).take(features.ravel()), values.ravel()],
            ["feature", "contribution"],
        )
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, top_k, np.int32), entries
        )

    high_risk = repartition_if_needed(inputs).filter(
        bundle.calibrate(bundle.classifier.probability(names)) >= HIGH_FROM
    )
    return high_risk.select(
        *keep, F.posexplode_outer(get_top_contributions(*names))
    ).select(*keep, (F.col("pos") + 1).alias("reason_rank"), "col.*")


def mean_contributions(transactions: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return each feature's mean signed and absolute contribution, and how often it ranks first.

    Contributions are computed as in :func:`top_reasons`, for all scorable transactions, and are
    pre-aggregated within each task.
    """
    names = bundle.feature_names
    inputs = _select_model_inputs(transactions, bundle)
    explainer = make_explainer(bundle.classifier, _median_baseline(inputs, names))

    def sum_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shap_values = explainer(as_matrix(batch.columns))
            sums = {
                "rows": np.full(len(names), len(batch)),
                "signed": shap_values.sum(1),
                "absolute": np.abs(shap_values).sum(1),
                "firsts": np.bincount(
                    _top_k_features(shap_values, 1)[0].ravel(), minlength=len(names)
                ),
            }
            yield pa.record_batch({"feature": names, **sums})

    schema = (
        "feature string, rows bigint, signed double, absolute double, firsts bigint"
    )
    return (
        repartition_if_needed(inputs)
        .mapInArrow(sum_contributions, schema)
        .groupBy("feature")
        .agg(
            (F.sum("signed") / F.sum("rows")).alias("mean_contribution"),
            (F.sum("absolute") / F.sum("rows")).alias("mean_abs_contribution"),
            F.sum("firsts").alias("top_reason_count"),
        )
    )


def _select_model_inputs(
    rows: DataFrame, bundle: ModelBundle, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter to scorable rows and select the ``keep`` columns and the model's features."""
    feature_cols = [
        col.alias(name) for name, col in zip(bundle.feature_names, bundle.inputs())
    ]
    return rows.filter(bundle.can_score()).select(*keep, *feature_cols)


def _median_baseline(inputs: DataFrame, names: Sequence[str]) -> np.ndarray:
    medians = exact_medians(inputs, {name: F.col(name) for name in names}, lower=True)
    return np.array([medians.get(name, 0.0) for name in names])


def make_explainer(
    classifier: Classifier, baseline: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that attributes each row's log-odds, relative to the baseline, to features.

    Its input and output have shape ``(n_features, n_rows)``. For a single ensemble the attributions
    are exact Shapley values. A stacked model is not a sum of trees, so each member's values are
    rescaled to that member's contribution to the blend (Chen, Lundberg and Lee, 2022).
    """
    members = [
        (ensemble, shapley_tables(ensemble, baseline))
        for ensemble in classifier.ensembles
    ]
    weights = classifier.combiner and classifier.combiner.weights

    def explain(inputs: np.ndarray) -> np.ndarray:
        shap_values = [
            contributions(ensemble, tables, inputs) for ensemble, tables in members
        ]
        for (ensemble, _), weight, values in zip(members, weights or (), shap_values):
            base = ensemble.margins(baseline[:, None])
            delta = values.sum(0)
            values *= (
                weight
                * (expit(base + delta) - expit(base))
                / np.where(delta == 0, 1, delta)
            )
        return sum(shap_values)

    return explain


def shapley_tables(
    ensemble: TreeEnsemble, baseline: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each tree's distinct features and a lookup table of their Shapley values by leaf.

    Replacing some of a row's features with baseline values combines bits of the two leaf indices.
    The Shapley values therefore depend only on the row's leaf and can be precomputed once per model
    rather than once per row.
    """
    tables = []
    base_leaves = ensemble.leaves(baseline[:, None])
    for features, values, base_leaf in zip(
        ensemble.features, ensemble.leaf_values, base_leaves
    ):
        unique_features, feature_masks = _bits_by_feature(features)
        membership, weights = _enumerate_coalitions(len(unique_features))
        coalition_masks = (membership @ feature_masks)[:, None]
        leaves = (
            np.arange(len(values)) & coalition_masks
            | int(base_leaf[0]) & ~coalition_masks
        )
        tables.append((unique_features, weights.T @ values[leaves]))
    return tables


def contributions(
    ensemble: TreeEnsemble,
    tables: Sequence[tuple[np.ndarray, np.ndarray]],
    inputs: np.ndarray,
) -> np.ndarray:
    """Return Shapley values of shape ``(n_features, n_rows)``.

    The values for each input row sum to its margin minus the baseline's margin.
    """
    shap_values = np.zeros(inputs.shape)
    for (features, values_by_leaf), leaves in zip(tables, ensemble.leaves(inputs)):
        shap_values[features] += values_by_leaf.take(leaves, axis=1)
    return shap_values


def _bits_by_feature(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's distinct features and a mask of the leaf index bits each one controls."""
    unique_features = np.unique(features)
    return unique_features, (features == unique_features[:, None]) @ (
        1 << np.arange(len(features))
    )


@cache
def _enumerate_coalitions(players: int) -> tuple[np.ndarray, np.ndarray]:
    """Return coalition membership and signed Shapley weights, shaped ``(2**players, players)``."""
    membership = np.arange(2**players)[:, None] >> np.arange(players) & 1
    size_weights = np.array(
        [1 / (players * comb(players - 1, size)) for size in range(players)]
    )
    return (
        membership,
        (2 * membership - 1)
        * size_weights[membership.sum(1, keepdims=True) - membership],
    )


def _top_k_features(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the top ``count`` features for each input row.

    ``values`` has shape ``(n_features, n_rows)``.
    """
    remaining = values.copy()
    row_indices = np.arange(values.shape[1])
    top_indices = []
    for _ in range(count):
        top_indices.append((remaining >= remaining.max(0) - _TIE_TOLERANCE).argmax(0))
        remaining[top_indices[-1], row_indices] = -np.inf
    features = np.column_stack(top_indices)
    return features, values[features, row_indices[:, None]]


def zero_ablation_impact(sales: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Measure how setting each feature to 0 changes the risk scores, risk bands and ROC-AUC."""
    names = list(bundle.feature_names)
    *ablated_cols, original_col = score_cols = [
        f"variant_{n}" for n in range(len(names) + 1)
    ]
    inputs = bundle.inputs()
    member_cols = [
        f"member_{index}" for index in range(len(bundle.classifier.ensembles))
    ]
    variants = sales.filter(bundle.can_score()).select(
        LABEL,
        *[
            _ablated_probabilities(ensemble, inputs).alias(member_col)
            for member_col, ensemble in zip(member_cols, bundle.classifier.ensembles)
        ],
    )

    def score_variant(variant: int) -> Column:
        return bundle.calibrate(
            bundle.classifier.blend([F.get(m, variant) for m in member_cols])
        )

    scores = materialize(
        variants.select(
            LABEL, *[score_variant(n).alias(name) for n, name in enumerate(score_cols)]
        )
    )
    before = F.col(original_col)
    after = F.col("score")
    band_changed = risk_band(after, bundle.threshold) != risk_band(
        before, bundle.threshold
    )
    changes = (
        unpivot_model_scores(scores, ablated_cols)
        .groupBy("model")
        .agg(
            F.avg(risk_score(F.abs(after - before), rounded=False)).alias(
                "mean_abs_change"
            ),
            F.count_if(band_changed).alias("band_changes"),
        )
    )
    aucs = materialize(roc_areas(scores, score_cols))
    base_auc = aucs.filter(F.col("model") == original_col).select("roc_auc").scalar()
    return (
        create_small_df(
            sales.sparkSession,
            list(zip(ablated_cols, names)),
            "model string, feature string",
        )
        .join(changes, "model", "left")
        .join(aucs, "model", "left")
        .select(
            "feature",
            "mean_abs_change",
            zero_if_null("band_changes").alias("band_changes"),
            "roc_auc",
            base_auc.alias("base_roc_auc"),
        )
    )


def _ablated_probabilities(ensemble: TreeEnsemble, inputs: Sequence[Column]) -> Column:
    """Return a row's probabilities with each feature zeroed in turn, then its original probability.

    Only trees that split on the ablated feature are re-evaluated. All variants sum their trees in
    the same order, so floating-point rounding does not break ties between rows.
    """

    @F.arrow_udf("array<double>")
    def predict_ablated(*columns: pa.Array) -> pa.Array:
        matrix = as_matrix(columns)
        margins = np.full(
            (len(matrix) + 1, matrix.shape[1]), ensemble.base_margin, float
        )
        zero_leaves = ensemble.leaves(np.zeros((len(matrix), 1)))
        trees = zip(
            ensemble.features,
            ensemble.leaf_values,
            ensemble.leaves(matrix),
            zero_leaves,
        )
        for features, values, leaves, zero_leaf in trees:
            leaves, all_leaves = leaves.astype(np.intp), np.arange(len(values))
            original_values = values.take(leaves)
            ablated_values = {
                feature: values[all_leaves & ~mask | int(zero_leaf[0]) & mask].take(
                    leaves
                )
                for feature, mask in zip(*_bits_by_feature(features))
            }
            for variant, variant_margins in enumerate(margins):
                variant_margins += ablated_values.get(variant, original_values)
        offsets = np.arange(0, margins.size + 1, len(margins), np.int32)
        return pa.ListArray.from_arrays(offsets, expit(margins).T.ravel())

    return predict_ablated(*inputs)


def loss_by_round(
    rows: DataFrame,
    ensemble: TreeEnsemble,
    class_weights: tuple[float, float],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the weighted mean ``log_loss`` after each boosting round (``iter``).

    Makes a single pass over the feature matrix ``rows``.
    """

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(ensemble.leaf_values))
        total_weight = 0.0
        for batch in batches:
            labels = batch[LABEL].to_numpy()
            inputs = as_matrix(batch.columns[1:])
            weights = np.take(class_weights, labels)
            loss_signs = 1.0 - 2 * labels
            margins = np.full(len(labels), ensemble.base_margin, float)
            for tree_no, leaves in enumerate(ensemble.leaves(inputs)):
                margins += ensemble.leaf_values[tree_no].take(leaves)
                losses[tree_no] += weights @ _softplus(loss_signs * margins)
            total_weight += weights.sum()
        rounds = np.arange(len(losses), dtype=np.int32)
        yield pa.record_batch(
            {
                "iter": rounds,
                "loss": losses,
                "weight": np.full(len(losses), total_weight),
            }
        )

    return (
        rows.select(LABEL, *features)
        .mapInArrow(sum_losses, "iter int, loss double, weight double")
        .groupBy("iter")
        .agg(F.try_divide(F.sum("loss"), F.sum("weight")).alias("log_loss"))
    )


def _softplus(values: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp(0, values)`` using NumPy functions that have vectorised kernels."""
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))
