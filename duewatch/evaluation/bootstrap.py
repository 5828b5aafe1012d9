"""Confidence intervals for ROC-AUC using the Poisson bootstrap.

Each resample gives every case a Poisson(1) weight derived from its id and the seed, so all models
share the same weights. Rows are sorted once rather than once per resample, and are never
replicated: each task reduces a sorted batch to three rows of counts per resample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.evaluation.ranking import (
    with_cumulative_counts,
    concordant_pairs,
    pair_fraction,
)
from duewatch.models.draws import uniform
from duewatch.schemas import LABEL
from duewatch.settings import CANDIDATES, SEED

# Resample id reserved for the original data, where every row has weight 1.
_ORIGINAL_SAMPLE_ID = 0

POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])
_SCORE_COUNTS_SCHEMA = "model string, resample bigint, score double, positives bigint, negatives bigint, lead double"


def auc_intervals(
    cases: DataFrame,
    id_col: str,
    num_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's exact ``roc_auc`` with its ``std_error``, ``ci_low`` and ``ci_high``."""
    aucs = _bootstrap_aucs(cases, id_col, num_resamples, seed)
    return aucs.groupBy("model").agg(*_confidence_interval_aggs("roc_auc", confidence))


def auc_differences(
    cases: DataFrame,
    id_col: str,
    models: Sequence[str] = CANDIDATES,
    num_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute pairwise ``auc_difference`` with its standard error and confidence interval.

    Each ``model`` is paired with every later one (``rival``). Model errors are correlated, so a
    paired comparison can detect a difference even when the individual intervals overlap.
    """
    aucs = _bootstrap_aucs(cases, id_col, num_resamples, seed)
    differences = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(other_model).alias("rival"),
            (F.col(model) - F.col(other_model)).alias("auc_difference"),
        )
        for model, other_model in combinations(models, 2)
    ]
    return (
        aucs.groupBy("resample")
        .pivot("model", list(models))
        .agg(F.max("roc_auc"))
        .select("resample", F.inline(F.array(*differences)))
        .groupBy("model", "rival")
        .agg(*_confidence_interval_aggs("auc_difference", confidence))
    )


def _confidence_interval_aggs(metric: str, confidence: float) -> list[Column]:
    """Build aggregates over resamples for a metric's estimate, standard error and interval."""
    resampled = F.when(F.col("resample") != _ORIGINAL_SAMPLE_ID, F.col(metric))
    return [
        F.max(F.when(F.col("resample") == _ORIGINAL_SAMPLE_ID, F.col(metric))).alias(
            metric
        ),
        F.stddev_samp(resampled).alias("std_error"),
        F.percentile(resampled, (1 - confidence) / 2).alias("ci_low"),
        F.percentile(resampled, (1 + confidence) / 2).alias("ci_high"),
    ]


def _bootstrap_aucs(
    cases: DataFrame, id_col: str, num_resamples: int, seed: int
) -> DataFrame:
    """Compute the exact ``roc_auc`` per model and ``resample``."""

    def count_batch_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model in batch["model"].unique():
                yield _count_run_scores(
                    batch.filter(pc.equal(batch["model"], model)), num_resamples
                )

    hashed = cases.select(
        "model", "score", LABEL, F.xxhash64(F.lit(seed), id_col).alias("draw")
    )
    num_partitions = int(cases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    score_counts = (
        hashed.repartitionByRange(num_partitions, "model", "score", "draw")
        .sortWithinPartitions("model", "score")
        .mapInArrow(count_batch_scores, _SCORE_COUNTS_SCHEMA)
        .groupBy("model", "resample", "score")
        .agg(*[F.sum(name).alias(name) for name in ("positives", "negatives", "lead")])
    )
    return (
        with_cumulative_counts(score_counts, ["model", "resample"])
        .groupBy("model", "resample")
        .agg(pair_fraction(concordant_pairs() + F.col("lead")).alias("roc_auc"))
    )


def _count_run_scores(sorted_run: pa.RecordBatch, num_resamples: int) -> pa.RecordBatch:
    """Compute weighted class counts per resample for a score-sorted run of one model's rows.

    The minimum and maximum scores may also occur in adjacent runs, so each gets its own bucket.
    All scores in between share one bucket and are treated as tied. ``lead`` corrects for this: it
    is the bucket's actual concordant pair count minus the count that a tie would give.
    """
    labels = sorted_run[LABEL].to_numpy()
    id_hashes = sorted_run["draw"].to_numpy()
    scores, score_starts = np.unique(sorted_run["score"].to_numpy(), return_index=True)
    bucket_starts = np.unique(np.minimum([0, 1, len(scores) - 1], len(scores) - 1))

    resample_counts = []
    for resample in range(num_resamples + 1):
        weights = np.searchsorted(
            POISSON_CDF, uniform(id_hashes, resample), side="right"
        )
        if resample == _ORIGINAL_SAMPLE_ID:
            weights = np.ones_like(weights)
        positives = np.add.reduceat(weights * labels, score_starts)
        negatives = np.add.reduceat(weights, score_starts) - positives
        neg_below = negatives.cumsum() - negatives
        concordant = np.add.reduceat(
            positives * (neg_below + negatives / 2), bucket_starts
        )
        positives = np.add.reduceat(positives, bucket_starts)
        negatives = np.add.reduceat(negatives, bucket_starts)
        resample_counts.append(
            (
                positives,
                negatives,
                concordant - positives * (neg_below[bucket_starts] + negatives / 2),
            )
        )

    positives, negatives, tie_correction = map(np.concatenate, zip(*resample_counts))
    return pa.record_batch(
        {
            "model": pa.repeat(sorted_run["model"][0], len(tie_correction)),
            "resample": np.repeat(np.arange(num_resamples + 1), len(bucket_starts)),
            "score": np.tile(scores[bucket_starts], num_resamples + 1),
            "positives": positives,
            "negatives": negatives,
            "lead": tie_correction,
        }
    )
