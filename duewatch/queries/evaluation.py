"""Evaluation queries for the three candidate models, using a previous run's holdout predictions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.evaluation import ranking, thresholds
from duewatch.evaluation.bootstrap import auc_differences, auc_intervals
from duewatch.evaluation.summaries import metrics_from_summaries, summarise_scores
from duewatch.functions.arithmetic import zero_if_null
from duewatch.functions.payment import risk_band, risk_score
from duewatch.models.logistic import calibration_input, fit_calibration, fit_combiner
from duewatch.operators.splitting import class_counts
from duewatch.plans.experiments import threshold_shift
from duewatch.plans.training import select_model, tune_and_calibrate
from duewatch.runtime import run_concurrently, create_single_column_df, new_scratch_path
from duewatch.schemas import LABEL
from duewatch.settings import BOOSTED, CANDIDATES
from duewatch.sources.sinks import write_table
from duewatch.sources.tables import read_table


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_predictions")


def _read_cases_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.unpivot_model_scores(_read_predictions(spark, data_dir))


def _include_all_models(metrics: DataFrame) -> DataFrame:
    """Left join metrics to the candidate list so every model appears, even for empty input."""
    return create_single_column_df(metrics.sparkSession, "model", CANDIDATES).join(
        metrics, "model", "left"
    )


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC, plus its mean and standard deviation across folds."""
    cases = ranking.with_all_folds(_read_cases_by_model(spark, data_dir))
    fold_metrics = ranking.with_fold_auc_stats(
        ranking.ranking_metrics(cases, ["model", "fold"])
    )
    return _include_all_models(
        fold_metrics.filter(F.col("fold") == ranking.ALL_FOLDS)
    ).select(
        "model",
        zero_if_null("case_count").alias("case_count"),
        zero_if_null("overdue_count").alias("overdue_count"),
        "roc_auc",
        F.col("mean_auc").alias("fold_mean"),
        F.col("std_auc").alias("fold_std"),
    )


def average_precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision and the base rate (the no-skill baseline)."""
    return _include_all_models(
        ranking.ranking_metrics(_read_cases_by_model(spark, data_dir), ["model"])
    ).select(
        "model",
        zero_if_null("pr_auc").alias("pr_auc"),
        F.try_divide("overdue_count", "case_count").alias("base_rate"),
    )


def metrics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC-AUC, precision and recall by model and sales channel."""
    return ranking.ranking_metrics(
        _read_cases_by_model(spark, data_dir), ["model", "channel"]
    ).drop("pr_auc")


def ranking_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    return ranking.curve_points(_read_cases_by_model(spark, data_dir), ["model"])


def risk_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the share of overdue sales captured up to each risk decile."""
    return ranking.decile_gains(
        _read_cases_by_model(spark, data_dir), ["model"], tie_breaker="case_id"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at a threshold of 0.5."""
    return thresholds.confusion_cells(
        thresholds.confusion_counts(_read_cases_by_model(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support by model and class, plus accuracy and averages."""
    return thresholds.class_report(
        thresholds.confusion_counts(_read_cases_by_model(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every threshold from 0.10 to 0.89."""
    return thresholds.sweep_thresholds(_read_cases_by_model(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's F1-optimal threshold, which would be the lower bound of its Medium band."""
    return thresholds.best_thresholds(_read_cases_by_model(spark, data_dir))


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed overdue rates in ten bins."""
    return thresholds.reliability(_read_cases_by_model(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC and average precision from stored summaries, by fold (-1 is overall)."""
    summaries = summarise_scores(
        _read_cases_by_model(spark, data_dir), ["model", "fold"]
    )
    stored_summaries = write_table(
        summaries, new_scratch_path(spark, "score-summaries"), "summaries"
    )
    return metrics_from_summaries(
        ranking.with_all_folds(stored_summaries), ["model", "fold"]
    )


def bootstrap_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC-AUC with bootstrap standard error and 95% CI (200 resamples)."""
    return _include_all_models(
        auc_intervals(_read_cases_by_model(spark, data_dir), "case_id")
    )


def paired_auc_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise ROC-AUC differences between models, with 95% confidence intervals."""
    return auc_differences(_read_cases_by_model(spark, data_dir), "case_id")


def fit_stack_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression that stacks the two boosted models.

    Return its coefficients and log loss, which are null if either class is missing.
    """
    predictions = _read_predictions(spark, data_dir)
    names = ["intercept", *[f"{model}_weight" for model in BOOSTED], "log_loss"]
    values = [None] * len(names)
    if combiner := fit_combiner(predictions, BOOSTED, class_counts(predictions)):
        loss = thresholds.log_loss(combiner.log_odds(*map(F.col, BOOSTED)))
        values = [combiner.intercept, *combiner.weights, loss]
    return predictions.agg(
        F.count("*").alias("case_count"),
        *[
            F.lit(value).cast("double").alias(name)
            for name, value in zip(names, values)
        ],
    )


def fit_sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibration for each model and report the Brier score before and after."""
    predictions = _read_predictions(spark, data_dir)

    def fit_and_summarise(model: str) -> Column:
        score = calibration_input(model, F.col(model))
        calibration = fit_calibration(predictions, score)
        return F.struct(
            F.lit(model).alias("model"),
            F.lit(calibration.weights[0]).alias("slope"),
            F.lit(calibration.intercept).alias("intercept"),
            thresholds.brier_score(F.col(model)).alias("brier_before"),
            thresholds.brier_score(calibration.probability(score)).alias("brier_after"),
        )

    model_summaries = run_concurrently(
        spark, *[partial(fit_and_summarise, model) for model in CANDIDATES]
    )
    return predictions.agg(F.array(*model_summaries).alias("figures")).select(
        F.inline("figures")
    )


def select_tune_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, tune and calibrate the best model, then assign each case a risk score and band."""
    predictions = _read_predictions(spark, data_dir)
    model = select_model(predictions)
    threshold, calibration = tune_and_calibrate(predictions, model)
    probability = calibration.probability(calibration_input(model, F.col(model)))
    return predictions.select(
        "case_id",
        LABEL,
        F.lit(model).alias("best_model"),
        F.lit(threshold).alias("threshold"),
        risk_score(probability, rounded=False).alias("risk_score"),
        risk_band(probability, threshold).alias("risk_band"),
    )


def threshold_after_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's F1 at its tuned threshold before and after calibration."""
    return threshold_shift(_read_predictions(spark, data_dir))
