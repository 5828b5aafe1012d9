"""Approximate ranking metrics from compact summaries that can be stored and merged later.

A summary holds each class's row count and a fixed number of score quantiles. Unlike a fixed-bin
histogram, it keeps its resolution wherever the scores cluster. Quantiles are densest among the
highest scores, where a few rows dominate average precision: in descending score order, the first
k of n quantiles represent a fraction (k / n)**2 of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.evaluation.ranking import metrics_from_counts
from duewatch.schemas import LABEL

QUANTILES = 2048
_SKETCH_ACCURACY = 100_000


def summarise_scores(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build one quantile summary per group, as a ``classes`` array indexed by label (0 or 1)."""
    midpoints = ", ".join(
        f"{1 - ((step + 0.5) / QUANTILES) ** 2}D" for step in range(QUANTILES)
    )
    probabilities = F.expr(f"array({midpoints})")
    class_scores = [F.when(F.col(LABEL) == label, F.col("score")) for label in (0, 1)]
    class_summaries = [
        F.struct(
            F.count(score).alias("cases"),
            F.percentile_approx(score, probabilities, _SKETCH_ACCURACY).alias(
                "quantiles"
            ),
        )
        for score in class_scores
    ]
    return cases.groupBy(*group_cols).agg(F.array(*class_summaries).alias("classes"))


def metrics_from_summaries(
    summaries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's summaries into exact counts and approximate ``roc_auc`` and ``pr_auc``."""
    quantile_weight = (2 * F.col("step") + 1) / QUANTILES**2
    weighted_quantiles = (
        summaries.select(*group_cols, F.posexplode("classes").alias(LABEL, "summary"))
        .select("*", F.posexplode("summary.quantiles").alias("step", "score"))
        .withColumn("cases", F.col("summary.cases") * quantile_weight)
    )
    score_counts = weighted_quantiles.groupBy(*group_cols, "score").agg(
        F.sum(F.col("cases") * F.col(LABEL)).alias("positives"),
        F.sum(F.col("cases") * (1 - F.col(LABEL))).alias("negatives"),
    )
    return metrics_from_counts(score_counts, group_cols).select(
        *group_cols,
        F.round("case_count").cast("bigint").alias("case_count"),
        F.round("overdue_count").cast("bigint").alias("overdue_count"),
        "roc_auc",
        "pr_auc",
    )
