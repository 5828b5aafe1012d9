"""Tests for range-partitioned ROC-AUC on synthetic data."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from duewatch.evaluation import areas
from duewatch.models import explain
from duewatch.queries import history
from duewatch.schemas import LABEL
from tests import brute_force
from tests.comparison import assert_same_rows

MODELS = ["distinct", "tied", "constant"]


@pytest.fixture(scope="module")
def cases():
    rng = np.random.default_rng(6)
    scores = rng.random(2000)
    pdf = pd.DataFrame(dict(zip(MODELS, (scores, scores.round(1).clip(0.6), 0.5))))
    return pdf.assign(**{LABEL: (rng.random(len(pdf)) < scores).astype("int32")})


@pytest.mark.parametrize("cases_per_range", [300, 2000])
def test_roc_auc_is_exact_and_task_size_is_bounded(
    spark, cases, monkeypatch, cases_per_range
):
    original_rank_range = areas._rank_range

    def rank_with_size_limit(table):
        if len(pc.list_flatten(table["scores"])) > 1.3 * cases_per_range:
            raise MemoryError("made-up limit of a task")
        return original_rank_range(table)

    monkeypatch.setattr(areas, "_rank_range", rank_with_size_limit)
    actual_df = areas.roc_areas(spark.createDataFrame(cases), MODELS, cases_per_range)
    assert_same_rows(
        actual_df, [(m, brute_force.roc_auc(cases[m], cases[LABEL])) for m in MODELS]
    )


def test_roc_auc_requires_both_classes(spark, cases):
    df = spark.createDataFrame(cases)
    overdue_df = df.filter(df[LABEL] == 1)
    assert_same_rows(
        areas.roc_areas(overdue_df, MODELS), [(model, None) for model in MODELS]
    )
    assert areas.roc_areas(df.limit(0), MODELS).isEmpty()


def test_missing_feature_impact_is_independent_of_range_size(
    spark, small_data, monkeypatch
):
    expected = history.missing_feature_impact(spark, small_data).collect()
    monkeypatch.setattr(
        explain, "roc_areas", partial(areas.roc_areas, cases_per_range=500)
    )
    assert_same_rows(history.missing_feature_impact(spark, small_data), expected)
