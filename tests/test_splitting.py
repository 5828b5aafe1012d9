"""Tests that stratified splits meet exact quotas, appear random and depend only on data and seed."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from duewatch.operators.splitting import SplitQuotas, split_rows
from duewatch.plans.training import split_features
from duewatch.queries import features
from duewatch.schemas import LABEL
from duewatch.settings import TrainingSettings


def make_labelled_df(spark, count, partitions=3):
    label_col = (F.col("id") % 4 == 0).cast("int")
    return spark.range(0, count, 1, partitions).withColumn(LABEL, label_col)


def collect_fold_assignments(df, settings=TrainingSettings()):
    split = split_rows(df, F.col("id"), ["id"], settings)
    return sorted(
        split.rows.select("id", LABEL, F.coalesce("fold", F.lit(-1))).collect()
    )


def assert_balanced_folds(labels_and_folds):
    counts = Counter(labels_and_folds)
    total_count = sum(counts.values())
    overdue_count = sum(count for (label, _), count in counts.items() if label == 1)
    test_count = math.ceil(Fraction(total_count, 5))
    assert counts[0, -1] + counts[1, -1] == test_count
    assert counts[1, -1] == math.floor(
        Fraction(test_count * overdue_count, total_count or 1) + Fraction(1, 2)
    )
    assert {fold for (_, fold), count in counts.items() if count} <= set(range(-1, 5))
    for labels in ((0,), (1,), (0, 1)):
        fold_sizes = [sum(counts[label, fold] for label in labels) for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_quotas_are_exact_for_all_small_tables():
    for on_time_count in range(40):
        for overdue_count in range(40):
            quotas = SplitQuotas.of((on_time_count, overdue_count))
            fold_quotas = dict(enumerate([quotas.test, *quotas.folds], start=-1))
            assignments = [
                (label, fold)
                for fold in fold_quotas
                for label in (0, 1)
                for _ in range(fold_quotas[fold][label])
            ]
            assert len(assignments) == on_time_count + overdue_count
            assert_balanced_folds(assignments)


@pytest.mark.parametrize("count", [0, 1, 2, 7, 103])
def test_small_tables_split_into_balanced_folds(spark, count):
    assignments = collect_fold_assignments(make_labelled_df(spark, count))
    assert [row[0] for row in assignments] == list(range(count))
    assert_balanced_folds((label, fold) for _, label, fold in assignments)


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    assignments = collect_fold_assignments(make_labelled_df(spark, 5000))
    assert assignments == collect_fold_assignments(
        make_labelled_df(spark, 5000, partitions=17).orderBy(F.desc("id"))
    )
    reseeded = collect_fold_assignments(
        make_labelled_df(spark, 5000), TrainingSettings(seed=43)
    )
    assert Counter(row[1:] for row in reseeded) == Counter(
        row[1:] for row in assignments
    )
    ids, _, folds = np.array(assignments).T
    assert abs(np.corrcoef(ids, folds)[0, 1]) < 0.05
    assert abs(np.corrcoef(np.array(reseeded)[:, 2], folds)[0, 1]) < 0.05


def test_duplicate_rows_are_distributed_proportionally_across_folds(spark):
    df = make_labelled_df(spark, 75_000).withColumn(
        "id", F.greatest("id", F.lit(34_999))
    )
    assignments = collect_fold_assignments(df)
    assert len(assignments) == 75_000
    assert_balanced_folds((label, fold) for _, label, fold in assignments)
    duplicate_counts = Counter(
        fold for row_id, _, fold in assignments if row_id == 34_999
    )
    assert duplicate_counts[-1] / 35_000 == pytest.approx(0.2, abs=0.01)
    assert [duplicate_counts[fold] / 35_000 for fold in range(5)] == pytest.approx(
        [0.16] * 5, abs=0.01
    )
