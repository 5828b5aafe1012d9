"""Tests for metrics, estimates and logistic fits against hand-computed and brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duewatch.evaluation import ranking
from duewatch.evaluation.summaries import (
    QUANTILES,
    metrics_from_summaries,
    summarise_scores,
)
from duewatch.models.logistic import fit_calibration
from duewatch.runtime import create_small_df
from duewatch.schemas import LABEL
from tests import brute_force
from tests.comparison import run_statement

EIGHT_CASES = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.6, 1),
    (0.4, 0),
    (0.3, 1),
    (0.2, 0),
    (0.05, 0),
]


def make_cases_df(spark, cases):
    rows = [
        ("m", n, float(score), int(label)) for n, (score, label) in enumerate(cases)
    ]
    return create_small_df(
        spark, rows, f"model string, case_id bigint, score double, {LABEL} int"
    )


def predictions(data_dir):
    return pd.read_parquet(f"{data_dir}/past_predictions.parquet")


def run_statement_as_pandas(statement, data_dir):
    columns, rows = run_statement(statement, data_dir)
    return pd.DataFrame(rows, columns=columns)


def test_best_model_breaks_ties_by_model_order(spark):
    auc_rows = [("stacked", 0.8), ("balanced", 0.8), ("subsampled", None)]
    metrics = create_small_df(spark, auc_rows, "model string, roc_auc double")
    assert ranking.best_model(metrics) == "balanced"
    assert ranking.best_model(metrics.filter(F.isnull("roc_auc"))) == "subsampled"


def test_constant_score_calibrates_to_mean_target(spark):
    calibration = fit_calibration(
        make_cases_df(spark, [(0.3, 1), (0.3, 0), (0.3, 0)]), F.col("score")
    )
    assert calibration.weights == (0,)
    assert brute_force.logistic(calibration.intercept) == pytest.approx(
        (2 / 3 + 2 / 4) / 3
    )


def test_summary_is_fixed_size_and_accurate_on_tightly_clustered_scores(spark):
    is_overdue = (F.col("id") % 25 == 0).cast("int")
    score = 0.5 + (F.randn(1) + 1.5 * is_overdue) / 1e9
    cases = spark.range(300_000).select(
        F.lit("m").alias("model"), is_overdue.alias(LABEL), score.alias("score")
    )
    summaries = summarise_scores(cases, ["model"])
    assert [len(entry.quantiles) for entry in summaries.first().classes] == [
        QUANTILES
    ] * 2
    estimate = metrics_from_summaries(summaries, ["model"]).first()
    exact = ranking.ranking_metrics(cases, ["model"]).first()
    assert (estimate.roc_auc, estimate.pr_auc) == pytest.approx(exact[3:5], rel=0.01)
