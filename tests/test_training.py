"""Tests for model training, including schema validation and single-class input."""

import json
from dataclasses import replace
from datetime import date
from functools import cache

import numpy as np
import pandas as pd
import pytest
from duewatch.models.logistic import Logistic
from duewatch.operators.feature_table import build_feature_table
from duewatch.plans.training import get_history_path, split_features, train
from duewatch.queries import features
from duewatch.schemas import LABEL, LEDGER, SchemaError
from duewatch.settings import TrainingSettings, TreeSettings
from duewatch.sources.tables import read_table
from tests.brute_force import roc_auc
from tests.rows import ledger_of, orders_of

FAST_TRAINING_SETTINGS = TrainingSettings(
    subsampled=TreeSettings(rounds=10, row_share=0.8, feature_share=0.8),
    balanced=TreeSettings(rounds=10),
)

# A calibration that ranks the safest sales as the riskiest.
INVERTED_CALIBRATION = Logistic(2.0, (-5.0,))


@pytest.fixture(scope="module")
def result(spark, sample_data):
    """Return a function that runs a training query and caches the result as a pandas DataFrame."""
    return cache(lambda query: query(spark, sample_data).toPandas())


def held_out_auc(predictions_df, column="probability"):
    test_df = predictions_df[predictions_df.split == "test"]
    return roc_auc(test_df[column], test_df[LABEL])


def test_training_fails_fast_and_reports_missing_columns(spark, tmp_path, output):
    (tmp_path / "ledger.csv").write_text(",".join(LEDGER.columns[2:]) + "\n")
    with pytest.raises(
        SchemaError, match="date, transaction_id; missing from orders: region"
    ):
        train(
            spark, str(tmp_path / "ledger.csv"), orders_of(spark).drop("region"), output
        )


def test_training_produces_model_from_small_single_class_dataset(spark, output):
    run = train(
        spark,
        ledger_of(spark, {}, {}, {}),
        orders_of(spark),
        output,
        FAST_TRAINING_SETTINGS,
    )
    (only_band,) = run.reports["bands"].collect()
    assert (only_band["count"], only_band.best_model) == (3, "subsampled")
    assert (only_band.threshold, only_band.test_roc_auc) == (0.5, None)
