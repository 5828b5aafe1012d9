"""Exact ranking metrics. Scores are not binned, and tied scores share a single threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import safe_divide, integer_divide
from duewatch.operators.ordering import with_running_totals
from duewatch.schemas import LABEL
from duewatch.settings import CANDIDATES, DEFAULT_THRESHOLD

ALL_FOLDS = -1


def unpivot_model_scores(
    predictions: DataFrame, models: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Unpivot the per-model probability columns into ``model`` and ``score`` rows."""
    id_cols = [name for name in predictions.columns if name not in models]
    return predictions.unpivot(id_cols, list(models), "model", "score")


def count_labels_by_score(
    cases: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``positives`` (overdue) and ``negatives`` per group and score, plus ``extra_aggs``."""
    return cases.groupBy(*group_cols, "score").agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
        *extra_aggs,
    )


def with_cumulative_counts(
    score_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add cumulative and total ``positives`` and ``negatives``, in descending score order."""
    return with_running_totals(
        score_counts, group_cols, [F.desc("score")], ["positives", "negatives"]
    )


def concordant_pairs() -> Column:
    """Count pairs in which a positive outranks a negative at this score. Ties count as 0.5."""
    return F.col("negatives") * (F.col("positives_so_far") - F.col("positives") / 2)


def pair_fraction(pairs: Column) -> Column:
    """Return ``pairs`` as a fraction of a group's positive-negative pairs, or null if it has none."""
    return F.try_divide(
        F.sum(pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _cumulative_precision() -> Column:
    return F.try_divide(
        "positives_so_far", F.col("positives_so_far") + F.col("negatives_so_far")
    )


def metrics_from_counts(
    score_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-group counts, ``roc_auc``, ``pr_auc``, and ``precision`` and ``recall`` at 0.5.

    ``pr_auc`` is step-wise average precision, unlike MLlib's interpolated area under the curve.
    """
    case_count = F.col("positives") + F.col("negatives")
    is_predicted_positive = F.col("score") >= DEFAULT_THRESHOLD
    true_positives = F.sum(F.when(is_predicted_positive, F.col("positives")))
    weighted_precision_sum = F.sum(F.col("positives") * _cumulative_precision())
    return (
        with_cumulative_counts(score_counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(case_count).alias("case_count"),
            F.sum("positives").alias("overdue_count"),
            pair_fraction(concordant_pairs()).alias("roc_auc"),
            safe_divide(weighted_precision_sum, F.sum("positives")).alias("pr_auc"),
            safe_divide(
                true_positives, F.sum(F.when(is_predicted_positive, case_count))
            ).alias("precision"),
            safe_divide(true_positives, F.sum("positives")).alias("recall"),
        )
    )


def ranking_metrics(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the metrics of :func:`metrics_from_counts` from row-level labels and scores."""
    return metrics_from_counts(count_labels_by_score(cases, group_cols), group_cols)


def with_all_folds(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its own ``fold`` and once with :data:`ALL_FOLDS`."""
    return df.withColumn("fold", F.explode(F.array("fold", F.lit(ALL_FOLDS))))


def with_fold_auc_stats(metrics: DataFrame) -> DataFrame:
    """Add each model's ``mean_auc`` and ``std_auc`` across folds to its per-fold metrics.

    Uses the population standard deviation. Single-class folds and :data:`ALL_FOLDS` are excluded.
    """
    fold_auc = F.when(F.col("fold") != ALL_FOLDS, F.col("roc_auc"))
    model_window = Window.partitionBy("model")
    return metrics.withColumns(
        {
            "mean_auc": F.avg(fold_auc).over(model_window),
            "std_auc": F.stddev_pop(fold_auc).over(model_window),
        }
    )


def best_model(metrics: DataFrame, models: Sequence[str] = CANDIDATES) -> str:
    """Return the first of ``models`` with the highest ``roc_auc``, given one row per model."""
    auc_by_model = dict(metrics.select("model", "roc_auc").dropna().collect())
    return max(models, key=lambda model: auc_by_model.get(model, -1.0))


def curve_points(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curves, with one point per group and distinct score."""
    return with_cumulative_counts(
        count_labels_by_score(cases, group_cols), group_cols
    ).select(
        *group_cols,
        "score",
        F.col("positives_so_far").alias("tp"),
        F.col("negatives_so_far").alias("fp"),
        F.try_divide("positives_so_far", "positives_total").alias("recall"),
        F.try_divide("negatives_so_far", "negatives_total").alias(
            "false_positive_rate"
        ),
        _cumulative_precision().alias("precision"),
    )


def decile_gains(
    cases: DataFrame, group_cols: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Compute cumulative gain and lift for each group's exact deciles, highest scores first."""
    projected = cases.select(
        *group_cols, "score", tie_breaker, LABEL, F.lit(1).alias("cases")
    )
    ranked = with_running_totals(
        projected, group_cols, [F.desc("score"), tie_breaker], ["cases"]
    )
    decile = integer_divide(10 * (F.col("cases_so_far") - 1), F.col("cases_total")) + 1
    deciles = ranked.groupBy(*group_cols, decile.cast("int").alias("decile")).agg(
        F.count("*").alias("case_count"),
        F.sum(LABEL).alias("overdue_count"),
        F.min("score").alias("min_score"),
    )
    group_window = Window.partitionBy(*group_cols)
    total_overdue = F.sum("overdue_count").over(group_window)
    cumulative_overdue = F.sum("overdue_count").over(group_window.orderBy("decile"))
    base_rate = total_overdue / F.sum("case_count").over(group_window)
    return deciles.withColumns(
        {
            "caught_share": F.try_divide(cumulative_overdue, total_overdue),
            "lift": F.try_divide(
                F.col("overdue_count") / F.col("case_count"), base_rate
            ),
        }
    )
