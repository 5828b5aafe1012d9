"""Training pipeline: build a saved, calibrated model and reports from the raw ledger and orders.

The same test split is used for model selection, threshold tuning, calibration and evaluation, so
the reported metrics are optimistic. Use :func:`duewatch.plans.experiments.backtest` for an unbiased
estimate.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.evaluation.ranking import (
    best_model,
    unpivot_model_scores,
    ranking_metrics,
    with_fold_auc_stats,
)
from duewatch.evaluation.thresholds import (
    best_thresholds,
    class_report,
    confusion_counts,
)
from duewatch.functions.arithmetic import zero_if_null
from duewatch.models.bundle import Classifier, ModelBundle
from duewatch.models.candidates import FINAL, NESTED, OUT_OF_FOLD, Candidates
from duewatch.models.logistic import Logistic, calibration_input, fit_calibration
from duewatch.models.scoring import with_scores
from duewatch.operators.encoding import to_value_lists
from duewatch.operators.feature_table import (
    FeatureTable,
    PaymentHistory,
    build_feature_table,
    feature_columns,
)
from duewatch.operators.portfolio import band_summary
from duewatch.operators.splitting import (
    SplitQuotas,
    SplitRows,
    sale_fingerprint,
    split_rows,
)
from duewatch.runtime import (
    run_concurrently,
    materialize,
    create_small_df,
    repartition_if_needed,
)
from duewatch.schemas import FEATURES, LABEL, LEDGER, ORDERS, require_columns
from duewatch.settings import BOOSTED, CANDIDATES, DEFAULTS, STACKED, TrainingSettings
from duewatch.sources.sinks import overwrite_csv, write_table
from duewatch.sources.tables import read_csv_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FittedModel:
    """The calibrated best model, all fitted candidates, and their test set ``predictions``."""

    bundle: ModelBundle
    candidates: Candidates
    predictions: DataFrame


@dataclass(frozen=True)
class TrainingRun:
    """The saved bundle, the scored history, and the written reports keyed by name."""

    bundle: ModelBundle
    scored: DataFrame
    reports: Mapping[str, DataFrame]


def train(
    spark: SparkSession,
    ledger: DataFrame | str,
    orders: DataFrame | str,
    output_dir: str,
    settings: TrainingSettings = DEFAULTS,
) -> TrainingRun:
    """Train on a ledger and orders, each a DataFrame or the path to a CSV with a header row.

    Writes the following under ``output_dir``:

    * ``model``: the bundle, for :meth:`ModelBundle.load`;
    * ``scored_transactions``: all feature rows with their risk score and band, as CSV;
    * ``history/<bundle id>``: the :class:`PaymentHistory` used to score raw postings;
    * ``reports/<bundle id>``: the tables ``dataset``, ``cross_validation``, ``candidates``,
      ``classes`` and ``bands``.
    """
    ledger, orders = read_inputs(spark, ledger, orders)
    lazy_features = build_feature_table(ledger, orders)
    features = replace(lazy_features, rows=materialize(lazy_features.rows))
    fitted = fit_model(features, settings, cross_validate=True)
    bundle = publish_model(fitted.bundle, features.history, output_dir)
    log.info(
        "Saved the %s model as bundle %d", bundle.classifier.name, bundle.bundle_id
    )

    scored_df = materialize(
        with_scores(repartition_if_needed(features.rows), bundle, rounded=False)
    )
    report_builders = {
        "dataset": lambda: _build_dataset_report(
            features.rows, fitted.candidates.data.quotas
        ),
        "cross_validation": lambda: build_cross_validation_report(fitted.candidates),
        "candidates": lambda: compare_models(fitted.predictions),
        "classes": lambda: class_report(
            confusion_counts(unpivot_model_scores(fitted.predictions))
        ),
        "bands": lambda: _build_band_report(scored_df, fitted),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(
            report_builders[name](), f"{output_dir}/reports/{bundle.bundle_id}", name
        )

    scored_csv_df, *report_dfs = run_concurrently(
        spark,
        lambda: overwrite_csv(scored_df, output_dir, "scored_transactions"),
        *[partial(write_report, name) for name in report_builders],
    )
    return TrainingRun(bundle, scored_csv_df, dict(zip(report_builders, report_dfs)))


def publish_model(
    bundle: ModelBundle, history: PaymentHistory, output_dir: str
) -> ModelBundle:
    """Save a bundle and its payment history.

    The bundle is published last, so its history already exists when it goes live.
    """
    spark = history.profiles.sparkSession
    model_dir = f"{output_dir}/model"
    staged_bundle = bundle.stage(spark, model_dir)
    history.save(get_history_path(output_dir, staged_bundle.bundle_id))
    return staged_bundle.publish(spark, model_dir)


def get_history_path(output_dir: str, bundle_id: int) -> str:
    """Return the path of the payment history saved with the given bundle."""
    return f"{output_dir}/history/{bundle_id}"


def read_inputs(
    spark: SparkSession, ledger: DataFrame | str, orders: DataFrame | str
) -> list[DataFrame]:
    """Load the ledger and orders and validate their required columns.

    CSV inputs are materialized to avoid reparsing, since training reads them several times.
    """
    sources = (ledger, orders)
    schemas = (LEDGER.requiring("category"), ORDERS)
    tables = [
        read_csv_table(spark, source, schema) if isinstance(source, str) else source
        for source, schema in zip(sources, schemas)
    ]
    require_columns(*zip(tables, schemas))
    return [
        materialize(table) if isinstance(source, str) else table
        for source, table in zip(sources, tables)
    ]


def split_features(
    features_df: DataFrame,
    settings: TrainingSettings = DEFAULTS,
    keep: Sequence[str] = ("transaction_id", "order_id"),
) -> SplitRows:
    """Split feature rows for training, selecting ``keep``, the 22 features and the label."""
    return split_rows(
        features_df, sale_fingerprint(), [*keep, *feature_columns()], settings
    )


def fit_model(
    features: FeatureTable,
    settings: TrainingSettings = DEFAULTS,
    models: Sequence[str] = CANDIDATES,
    cross_validate: bool = False,
) -> FittedModel:
    """Fit ``models``, then select, tune and calibrate the best one on the test set.

    ``cross_validate`` also fits the models required by :func:`build_cross_validation_report`.
    """
    vocabularies = to_value_lists(features.vocabulary)
    splits = split_features(features.rows, settings, keep=())
    log.info("Training on %d on-time and %d overdue rows", *splits.quotas.training())

    if cross_validate:
        candidates = Candidates.fit(
            splits, (FINAL, OUT_OF_FOLD, NESTED), BOOSTED, settings
        )
    elif STACKED in models:
        candidates = Candidates.fit(splits, (FINAL, OUT_OF_FOLD), BOOSTED, settings)
    else:
        candidates = Candidates.fit(splits, (FINAL,), models, settings)
    classifiers = {model: candidates.classifier(model) for model in models}
    predictions_df = predict_test_rows(splits, list(classifiers.values()))

    selected_model = select_model(predictions_df, models)
    threshold, calibration = tune_and_calibrate(predictions_df, selected_model)
    bundle = ModelBundle(
        classifiers[selected_model], calibration, threshold, FEATURES, vocabularies
    )
    return FittedModel(bundle, candidates, predictions_df)


def build_probability_columns(classifiers: Sequence[Classifier]) -> list[Column]:
    """Build a probability column named after each classifier. Shared ensembles are scored once."""
    ensembles = {
        ensemble for classifier in classifiers for ensemble in classifier.ensembles
    }
    scores = {ensemble: ensemble.probability(FEATURES) for ensemble in ensembles}
    return [
        c.blend([scores[member] for member in c.ensembles]).alias(c.name)
        for c in classifiers
    ]


def predict_test_rows(
    splits: SplitRows, classifiers: Sequence[Classifier]
) -> DataFrame:
    """Return the test set labels with one probability column per classifier."""
    return materialize(
        splits.test.select(LABEL, *build_probability_columns(classifiers))
    )


def select_model(predictions_df: DataFrame, models: Sequence[str] = CANDIDATES) -> str:
    """Return the name of the model with the highest held-out ROC-AUC."""
    if len(models) == 1:
        return models[0]
    return best_model(
        ranking_metrics(unpivot_model_scores(predictions_df, models), ["model"]), models
    )


def tune_and_calibrate(predictions_df: DataFrame, model: str) -> tuple[float, Logistic]:
    """Fit a model's threshold and calibration, both on its uncalibrated held-out predictions."""
    threshold, calibration = run_concurrently(
        predictions_df.sparkSession,
        lambda: best_thresholds(unpivot_model_scores(predictions_df, [model]), [model])
        .first()
        .threshold,
        lambda: fit_calibration(predictions_df, calibration_input(model, F.col(model))),
    )
    return threshold, calibration


def compare_models(
    predictions_df: DataFrame, models: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Return one row of ranking metrics and confusion counts per model, flagging the best model."""
    scores_df = unpivot_model_scores(predictions_df, models)
    metrics_df = materialize(ranking_metrics(scores_df, ["model"]))
    return (
        confusion_counts(scores_df, models)
        .join(metrics_df, "model", "left")
        .select(
            "model",
            F.array_position(F.lit(list(models)), F.col("model"))
            .cast("int")
            .alias("position"),
            zero_if_null("case_count").alias("test_rows"),
            zero_if_null("overdue_count").alias("test_overdue"),
            "roc_auc",
            zero_if_null("pr_auc").alias("pr_auc"),
            "tn",
            "fp",
            "fn",
            "tp",
            (F.col("model") == best_model(metrics_df, models)).alias("is_best"),
        )
    )


def build_cross_validation_report(candidates: Candidates) -> DataFrame:
    """Report held-out ROC-AUC per candidate and fold, with the mean and std dev across folds."""
    model_folds_df = create_small_df(
        candidates.data.rows.sparkSession,
        [
            (model, fold, sum(counts))
            for model in CANDIDATES
            for fold, counts in enumerate(candidates.data.quotas.folds)
        ],
        "model string, fold int, fold_rows bigint",
    )
    metrics_df = ranking_metrics(
        unpivot_model_scores(candidates.cross_validated()), ["model", "fold"]
    )
    auc_df = metrics_df.select("model", "fold", "roc_auc")
    return with_fold_auc_stats(model_folds_df.join(auc_df, ["model", "fold"], "left"))


def _build_dataset_report(features_df: DataFrame, quotas: SplitQuotas) -> DataFrame:
    """Report the feature table's size and overdue rate, reusing the counts from the split."""
    row_count = sum(quotas.test + quotas.training())
    overdue_count = quotas.test[1] + quotas.training()[1]
    return create_small_df(
        features_df.sparkSession,
        [
            (
                row_count,
                len(features_df.columns),
                overdue_count,
                100 * overdue_count / row_count if row_count else None,
            )
        ],
        "row_count bigint, column_count int, overdue_count bigint, overdue_pct double",
    )


def _build_band_report(scored_df: DataFrame, fitted: FittedModel) -> DataFrame:
    """Report outcomes by band with the best model's name, threshold and calibrated test ROC-AUC."""
    bundle = fitted.bundle
    test_scores_df = unpivot_model_scores(fitted.predictions, [bundle.classifier.name])
    calibrated_df = test_scores_df.withColumn("score", bundle.calibrate(F.col("score")))
    return band_summary(scored_df).withColumns(
        {
            "best_model": F.lit(bundle.classifier.name),
            "threshold": F.lit(bundle.threshold),
            "test_roc_auc": ranking_metrics(calibrated_df, ["model"])
            .select("roc_auc")
            .scalar(),
        }
    )
