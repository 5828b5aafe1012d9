"""Tests for per-fold model sampling and scoring on synthetic data."""

from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F
from duewatch.models.trees import probability_by_route


def test_batch_evaluates_only_models_with_routed_rows(spark):
    used = SimpleNamespace(margins=lambda inputs: 0 * inputs[0])
    unused = SimpleNamespace()
    probability = probability_by_route(
        {0: used, 1: unused}, F.lit(0), [F.col("id").cast("double")]
    )
    assert [row[0] for row in spark.range(3).select(probability).collect()] == [0.5] * 3
