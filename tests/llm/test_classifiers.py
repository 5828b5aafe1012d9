"""Tests for language identification and quality scoring, evaluated on held-out rows."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duewatch.llm import language, queries
from duewatch.llm.ftrl import Ftrl
from duewatch.llm.language import (
    CharacterNgrams,
    find_best_temperature,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    log_loss_gradient,
)
from duewatch.llm.quality import (
    fit_quality_model,
    ordinal_gradient,
    score_quality,
    to_ordered_thresholds,
)
from duewatch.runtime import materialize, create_small_df
from duewatch.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, random_text, with_edge_case_rows

# Three synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "aeiklmn", "bb": "aeoprst", "cc": "аеиклмн"}


def test_ngrams_are_counted_per_text_after_normalization():
    buckets, counts, offsets = CharacterNgrams(bits=24).counts(
        pa.array(["Abab, 12 É", "", "b"])
    )
    for i, text in enumerate([" abab é ", " ", " b "]):
        ngrams = Counter(
            text[pos : pos + n] for n in range(1, 5) for pos in range(len(text) - n + 1)
        )
        assert sorted(counts[offsets[i] : offsets[i + 1]]) == sorted(ngrams.values())
    assert buckets[offsets[1]] in buckets[: offsets[1]]


def test_elastic_net_zeroes_noise_weights_and_keeps_signal():
    rng = np.random.default_rng(1)
    ftrl = Ftrl(0.5, 1.0, 3.0, 0.1, 1, 1)
    labels = rng.integers(0, 3, 2000)
    examples = [
        (np.array([label, rng.integers(3, 200)]), np.ones(2), label) for label in labels
    ]
    state = np.zeros((2, 200, 3))
    ftrl.update(state, examples, log_loss_gradient)
    weights = ftrl.weights(*state)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert not weights[3:].any()


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, (5000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert find_best_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_identifies_language_of_held_out_documents(spark, sample_data):
    labels = read_table(spark, sample_data, "documents").select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, sample_data).join(labels, "doc_id").collect()
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang == row.lang_pred for row in held_out])
    assert len(rows) == labels.count() and 0.25 < len(held_out) / len(rows) < 0.4
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.04)


def test_downsamples_before_shuffling_by_language(spark):
    df = create_small_df(spark, [("aa", "text")], "lang string, text string")
    plan = (
        language._sample_per_language(df, 2000, materialize)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    window_plan = plan[plan.index("Window [") :]
    assert window_plan.index("Exchange hashpartitioning(lang") < window_plan.index(
        "BroadcastHashJoin"
    )


def test_language_id_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    examples = [
        (lang, random_text(rng, 30, ALPHABETS[lang]))
        for lang in ALPHABETS
        for _ in range(40)
    ]
    examples += [examples[0]] * 60 + [(None, "text"), ("dd", None), ("ee", "123")]
    train_df = create_small_df(spark, examples, "lang string, text string")
    sharded_optimizer = replace(language.DEFAULT_OPTIMIZER, examples_per_shard=30)
    model, repartitioned_model = (
        fit_language_model(df, examples_per_language=30, training=sharded_optimizer)
        for df in (train_df, train_df.repartition(3))
    )
    assert model.languages == list(ALPHABETS)
    np.testing.assert_allclose(model.weights, repartitioned_model.weights, atol=1e-4)

    mostly_bb = f"{random_text(rng, 500, ALPHABETS['aa'])} {random_text(rng, 500, ALPHABETS['bb']) * 800}"
    identifiable = [
        (1, mostly_bb, "bb"),
        *[(None, "мила", "cc")] * 2,
        (1, "Milk!", "aa"),
    ]
    cases = [*identifiable, *[(2, text, "und") for text in (None, "", " 12 € 🙂")]]
    docs = make_documents_df(spark, [case[:2] for case in cases])
    predictions = identify_languages(docs, model).collect()
    assert_same_rows(
        [row[:2] for row in predictions], [(doc_id, lang) for doc_id, _, lang in cases]
    )
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )
    filtered_docs = filter_by_language_score(docs, model)
    assert filtered_docs.columns == docs.columns and filtered_docs.count() == len(
        identifiable
    )
    assert identify_languages(docs.limit(0), model).collect() == []

    empty_model = fit_language_model(train_df.limit(0))
    assert {row[1:] for row in identify_languages(docs, empty_model).collect()} == {
        ("und", 0.0)
    }


@pytest.mark.parametrize("label", range(4))
def test_ordinal_gradient_matches_finite_differences(label):
    weights = np.random.default_rng(label).normal(size=5)
    features = np.array([0.5, 2.0])

    def loss(weights):
        tail_probs = 1 / (
            1 + np.exp(to_ordered_thresholds(weights[2:]) - features @ weights[:2])
        )
        return -np.log(-np.diff([1, *tail_probs, 0])[label])

    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    gradient = ordinal_gradient(weights[:, None], features, label)
    np.testing.assert_allclose(gradient.ravel(), expected, atol=1e-6)


def test_quality_model_learns_five_ordinal_grades_and_scores_edge_cases(spark):
    rng = random.Random(4)
    quality_words = ["sourced", "lucid", "thorough", "balanced"]
    texts = [
        " ".join([random_text(rng, 30), *rng.sample(quality_words, n % 5)])
        for n in range(1500)
    ]
    rows = with_edge_case_rows([*texts, random_text(rng, 100_000)])
    docs = make_documents_df(spark, rows)
    ratings = [(n, n % 5 + 1) for n in range(1000)] + [
        (None, 3),
        (7, None),
        (5, 4),
        (10**9, 9),
    ]
    ratings = create_small_df(spark, ratings, "doc_id long, grade int")
    model = fit_quality_model(docs, ratings, max_examples=900)
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )

    scored = score_quality(docs, model, min_grade=4).collect()
    assert len(scored) == len(rows)
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in scored
    )
    held_out = [row for row in scored if row.doc_id in range(1000, 1500)]
    assert (
        np.mean([abs(row.expected_grade - row.doc_id % 5 - 1) for row in held_out])
        < 0.25
    )
    assert all(row.keep == (row.doc_id % 5 >= 3) for row in held_out)
    assert score_quality(docs.limit(0), model, 4).collect() == []


@pytest.mark.parametrize(
    ("grade", "expected"), [(None, (None, None, True)), (1, (1.0, 0.0, False))]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, grade, expected):
    docs = make_documents_df(spark, [(1, "some text")])
    model = fit_quality_model(
        docs, create_small_df(spark, [(1, grade)], "doc_id long, grade int")
    )
    assert score_quality(docs, model, min_grade=2).collect() == [(1, *expected)]


def test_quality_filter_separates_clean_from_toxic_and_junk_on_held_out_data(
    spark, sample_data
):
    docs, labels = (
        read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    ratings = queries.labels_to_ratings(labels)
    model = fit_quality_model(docs, ratings.filter(~queries.is_held_out()))
    scored = score_quality(docs, model, queries.CLEAN).filter(queries.is_held_out())
    keep_rates_df = (
        scored.join(ratings, "doc_id")
        .groupBy("grade")
        .agg(F.avg(F.col("keep").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert (
        keep_rates[queries.CLEAN] > 0.95
        and keep_rates[queries.JUNK] < 0.3
        and keep_rates[queries.TOXIC] < 0.2
    )
