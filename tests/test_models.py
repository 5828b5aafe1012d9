"""Tests for gradient boosting, model bundles and explanations on small synthetic datasets."""

from dataclasses import replace
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duewatch.models import explain
from duewatch.models.bundle import Classifier, ModelBundle
from duewatch.models.logistic import Logistic
from duewatch.models.trees import TreeEnsemble
from duewatch.operators.encoding import fit_vocabulary, to_value_lists
from duewatch.plans.scoring import UnscorableError, score_transactions
from duewatch.queries import history
from duewatch.schemas import LABEL, TEXT_FIELDS, SchemaError
from duewatch.settings import TreeSettings
from duewatch.sources.tables import read_table
from tests import brute_force
from tests.rows import TRANSACTION, make_transactions_df

INPUTS = list("abcdefghij")
EQUAL_WEIGHTS = (1.0, 1.0)
FAST_TREE_SETTINGS = TreeSettings(rounds=23, depth=3, learning_rate=0.1)


@pytest.fixture(scope="module")
def examples():
    """Generate rows labelled by linear, step and interaction effects, with five noise features."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(9000, len(INPUTS))), columns=INPUTS)
    pdf["j"] = 0.0
    log_odds = pdf.a + 1.5 * (pdf.b > 0.5) + 2.5 * (pdf.c > 0) * (pdf.d > 0) - 2
    pdf[LABEL] = (rng.random(len(pdf)) < brute_force.logistic(log_odds)).astype("int32")
    pdf["fold"] = np.arange(len(pdf), dtype="int32") % 3
    pdf["draw"] = rng.integers(-(2**63), 2**63 - 1, len(pdf))
    return pdf


def to_feature_matrix(pdf):
    return pdf[INPUTS].to_numpy().T


def assert_same_trees(actual, expected):
    for attr in ("features", "borders", "leaf_values"):
        assert np.array_equal(getattr(actual, attr), getattr(expected, attr))


def test_stacked_bundle_scores_match_after_save_and_load(
    spark, bundle, small_data, output
):
    (trees,) = bundle.classifier.ensembles
    truncated = trees.features[:9, :2], trees.borders[:9, :2], trees.leaf_values[:9, :4]
    ensembles = trees, TreeEnsemble(*truncated, base_margin=-1)
    stacked = replace(
        bundle, classifier=Classifier("stacked", ensembles, Logistic(-2, (3, 1.5)))
    )
    stacked.save(spark, output)
    restored = ModelBundle.load(spark, output)

    transactions = read_table(spark, small_data, "new_transactions")
    before, after = zip(
        *transactions.select(stacked.probability(), restored.probability()).collect()
    )
    assert before == after and len(set(before)) > 100
    assert (restored.threshold, restored.vocabularies) == (
        bundle.threshold,
        bundle.vocabularies,
    )


def test_save_replaces_current_bundle_unless_interrupted(spark, bundle, output):
    with pytest.raises(FileNotFoundError):
        ModelBundle.load(spark, output)
    first = bundle.save(spark, output, keep_id=True)
    trees = spark.read.parquet(f"{output}/model_trees.parquet")
    orphaned_trees = trees.withColumn("bundle_id", F.col("bundle_id") + 1)
    orphaned_trees.write.parquet(f"{output}/model_trees.parquet", mode="append")
    assert (
        ModelBundle.load(spark, output).bundle_id == first.bundle_id == bundle.bundle_id
    )

    replace(bundle, threshold=0.2).save(spark, output, keep_id=True)
    current = ModelBundle.load(spark, output)
    assert current.threshold == 0.2
    assert_same_trees(*current.classifier.ensembles, *bundle.classifier.ensembles)
    assert (
        ModelBundle.load(spark, output, first.bundle_id).threshold == bundle.threshold
    )


def test_save_supports_existing_trees_without_bundle_id(
    spark, bundle, small_data, output
):
    for table in ("model_bundle", "model_trees"):
        read_table(spark, small_data, table).write.parquet(f"{output}/{table}.parquet")
    saved = replace(bundle, threshold=0.2, bundle_id=None).save(spark, output)
    assert saved.bundle_id == bundle.bundle_id + 1
    for expected in (saved, bundle):
        restored = ModelBundle.load(spark, output, expected.bundle_id)
        assert restored.threshold == expected.threshold
        assert_same_trees(*restored.classifier.ensembles, *bundle.classifier.ensembles)


def test_bundle_supports_large_vocabulary(spark, bundle, output):
    categories = spark.range(120_000).select(
        F.format_string("c%06d", "id").alias("category")
    )
    defaults = {
        field: F.lit(TRANSACTION[field]) for field in TEXT_FIELDS if field != "category"
    }
    sales = categories.withColumns(defaults)
    replace(bundle, vocabularies=to_value_lists(fit_vocabulary(sales))).save(
        spark, output
    )
    transactions = make_transactions_df(
        spark, {"category": "c119999"}, {"category": "c120000"}
    )
    (scored,) = score_transactions(
        transactions, ModelBundle.load(spark, output), output
    ).collect()
    assert scored.category_enc == 119_999 and 0 < scored.risk_score < 100


def test_unseen_categories_are_quarantined_or_raise_in_strict_mode(
    spark, bundle, output
):
    transactions = make_transactions_df(
        spark, {}, {"channel": "online", "region": None}
    )
    assert score_transactions(transactions, bundle, output).count() == 1
    (rejected,) = spark.read.parquet(f"{output}/quarantine/transactions").collect()
    assert rejected.faults == [("channel", "unseen"), ("region", "unseen")]
    with pytest.raises(UnscorableError, match="has not seen the (channel|region)"):
        score_transactions(transactions, bundle)
    with pytest.raises(SchemaError, match="qty_gap, region"):
        score_transactions(transactions.drop("region", "qty_gap"), bundle)


def test_contributions_match_brute_force_shapley_values():
    rng = np.random.default_rng(2)
    trees = TreeEnsemble(
        rng.integers(0, 5, (12, 4)), rng.normal(size=(12, 4)), rng.normal(size=(12, 16))
    )
    inputs = rng.normal(size=(5, 20))
    baseline = rng.normal(size=5)

    expected = np.zeros(inputs.shape)
    for feature_order in permutations(range(5)):
        masked_inputs = np.repeat(baseline[:, None], 20, axis=1)
        for feature in feature_order:
            previous_margins = trees.margins(masked_inputs)
            masked_inputs[feature] = inputs[feature]
            expected[feature] += (trees.margins(masked_inputs) - previous_margins) / 120
    actual = explain.contributions(
        trees, explain.shapley_tables(trees, baseline), inputs
    )
    assert actual == pytest.approx(expected, abs=1e-12)


def test_stacked_contributions_sum_to_log_odds_minus_baseline():
    rng = np.random.default_rng(4)
    ensembles = [
        TreeEnsemble(
            rng.integers(0, 4, (6, 2)), *[rng.normal(size=(6, n)) for n in (2, 4)]
        )
        for _ in range(2)
    ]
    inputs = rng.normal(size=(5, 30))
    stacked = Classifier("stacked", tuple(ensembles), Logistic(-2, (3, 1.5)))
    log_odds = np.dot(
        (3, 1.5), [brute_force.logistic(trees.margins(inputs)) for trees in ensembles]
    )

    contributions = explain.make_explainer(stacked, baseline=inputs[:, 0])(inputs)
    assert contributions.sum(0) == pytest.approx(log_odds - log_odds[0], abs=1e-12)
    assert not contributions[4].any() and np.abs(contributions[:, 0]).max() < 1e-12
