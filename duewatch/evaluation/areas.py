"""Exact ROC-AUC for multiple score columns of one DataFrame.

Unpivoting would multiply the rows each task has to count and sort. Instead, each column is split
into ranges of roughly equal size, one per task. The number of ranges grows with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.evaluation.ranking import pair_fraction
from duewatch.schemas import LABEL
from duewatch.settings import SEED

CASES_PER_RANGE = 2_000_000

# Sampling only determines the range boundaries; it does not affect the AUC.
_SAMPLES_PER_RANGE = 1000

_SCORE_COUNTS_SCHEMA = (
    "task int, model string, label int, scores array<double>, counts array<int>"
)
_RANGE_STATS_SCHEMA = (
    "task long, model string, positives long, negatives long, pairs double"
)


def roc_areas(
    cases: DataFrame, models: Sequence[str], cases_per_range: int = CASES_PER_RANGE
) -> DataFrame:
    """Compute ``roc_auc`` per ``model`` score column, or null if either class is absent.

    Scores must be non-null. Ties count as half a concordant pair. ``cases`` is scanned several
    times, so it should be persisted or materialized.
    """
    case_count = cases.count()
    ranges = max(1, math.ceil(case_count / cases_per_range))
    borders: Sequence[Sequence[float]] = [[] for _ in models]
    if ranges > 1:
        sample = cases.sample(min(1.0, ranges * _SAMPLES_PER_RANGE / case_count), SEED)
        probabilities = [i / ranges for i in range(1, ranges)]
        borders = sample.approxQuantile(list(models), probabilities, 0.1 / ranges)

    descending_window = Window.partitionBy("model").orderBy(F.desc("task"))
    return (
        cases.select(LABEL, *models)
        .mapInArrow(
            partial(_count_batch_scores, dict(zip(models, borders)), ranges),
            _SCORE_COUNTS_SCHEMA,
        )
        .repartitionById(len(models) * ranges, "task")
        .groupBy("task")
        .applyInArrow(_rank_range, _RANGE_STATS_SCHEMA)
        .withColumn(
            "above", F.sum("positives").over(descending_window) - F.col("positives")
        )
        .groupBy("model")
        .agg(
            pair_fraction(
                F.col("pairs") + F.col("above").cast("double") * F.col("negatives")
            ).alias("roc_auc")
        )
    )


def _count_batch_scores(
    borders: Mapping[str, Sequence[float]],
    ranges: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct scores and their counts, one row per model, class and range."""
    for batch in batches:
        labels = batch[LABEL].to_numpy(zero_copy_only=False)
        tables = []
        for label in (0, 1):
            class_batch = batch.filter(labels == label)
            for model_index, (model, model_borders) in enumerate(borders.items()):
                scores, counts = np.unique(
                    class_batch[model].to_numpy(), return_counts=True
                )
                offsets = np.array(
                    [0, *scores.searchsorted(model_borders), len(scores)], np.int32
                )
                task_ids = model_index * ranges + np.arange(
                    len(model_borders) + 1, dtype=np.int32
                )
                columns = {
                    "task": task_ids,
                    "model": pa.repeat(model, len(task_ids)),
                    "label": np.full_like(task_ids, label),
                    "scores": pa.ListArray.from_arrays(offsets, scores),
                    "counts": pa.ListArray.from_arrays(
                        offsets, counts.astype(np.int32)
                    ),
                }
                tables.append(pa.table(columns))
        yield from pa.concat_tables(tables).combine_chunks().to_batches()


def _rank_range(tallies: pa.Table) -> pa.Table:
    """Count the positives, negatives and concordant ``pairs`` within one score range."""

    def get_class_score_counts(label: int) -> list[np.ndarray]:
        class_rows = tallies.filter(pc.equal(tallies["label"], label))
        return [
            pc.list_flatten(class_rows[name]).to_numpy()
            for name in ("scores", "counts")
        ]

    (neg_scores, neg_counts), (pos_scores, pos_counts) = get_class_score_counts(
        0
    ), get_class_score_counts(1)
    order = neg_scores.argsort(kind="stable")
    neg_scores, neg_cumsum = neg_scores[order], np.append(0, neg_counts[order].cumsum())
    neg_below, neg_at_or_below = (
        neg_cumsum[neg_scores.searchsorted(pos_scores, side)]
        for side in ("left", "right")
    )
    stats = {
        "positives": int(pos_counts.sum()),
        "negatives": int(neg_cumsum[-1]),
        "pairs": float((pos_counts * ((neg_below + neg_at_or_below) / 2)).sum()),
    }
    return pa.Table.from_pylist(
        [tallies.select(["task", "model"])[:1].to_pylist()[0] | stats]
    )
