"""Backtests and credit control reports that score historical sales with the stored model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from duewatch.evaluation.follow_up import outcomes_by_band
from duewatch.models.bundle import ModelBundle
from duewatch.models.explain import zero_ablation_impact
from duewatch.models.scoring import with_scores
from duewatch.operators import portfolio
from duewatch.operators.feature_table import (
    build_feature_table,
    fit_and_enrich_sales,
    prepare_inputs,
)
from duewatch.plans.ingest import latest_reports, payment_reports
from duewatch.plans.refresh import ScoredHistory
from duewatch.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    repartition_if_needed,
)
from duewatch.schemas import LABEL
from duewatch.sources.csv_exports import LEDGER_FEED, Exports
from duewatch.sources.sinks import overwrite_csv
from duewatch.sources.tables import read_ledger, read_orders, read_table


def _load_sales_features_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ModelBundle]:
    """Return all sales with their 22 input fields, and the stored model bundle."""
    sales, orders = prepare_inputs(
        read_ledger(spark, data_dir), read_orders(spark, data_dir)
    )
    (_, enriched_sales), bundle = run_concurrently(
        spark,
        lambda: fit_and_enrich_sales(sales, orders),
        lambda: ModelBundle.load(spark, data_dir),
    )
    return repartition_if_needed(enriched_sales), bundle


def _score_sales(
    spark: SparkSession, data_dir: str, only: Column | None = None
) -> DataFrame:
    """Return sales with their unrounded risk score and band.

    If the ``only`` predicate is given, keep just the scorable sales that match it.
    """
    sales, bundle = _load_sales_features_and_model(spark, data_dir)
    if only is not None:
        sales = sales.filter(only & bundle.can_score())
    return with_scores(sales, bundle, rounded=False)


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all historical sales, write the full table to CSV and return the scores and bands."""
    features, bundle = run_concurrently(
        spark,
        lambda: build_feature_table(
            read_ledger(spark, data_dir), read_orders(spark, data_dir)
        ),
        lambda: ModelBundle.load(spark, data_dir),
    )
    scored = with_scores(repartition_if_needed(features.rows), bundle, rounded=False)
    return overwrite_csv(
        scored, new_scratch_path(spark, "history"), "scored_transactions"
    ).select(
        "transaction_id",
        "date",
        "sku_id",
        "order_id",
        "distributor_id",
        LABEL,
        "risk_score",
        "risk_band",
    )


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and overdue historical sales by risk band."""
    return portfolio.band_summary(_score_sales(spark, data_dir))


def monthly_band_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest by month how well the bands separate overdue sales and how many are rated Low."""
    return portfolio.monthly_bands(_score_sales(spark, data_dir))


def open_exposure_by_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's open exposure and expected overdue amount."""
    open_sales = _score_sales(spark, data_dir, only=portfolio.is_collectable())
    return portfolio.exposure_by_distributor(open_sales)


def collection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 open sales per region by amount at risk, for collections."""
    return portfolio.worklist(
        _score_sales(spark, data_dir, only=portfolio.is_collectable())
    )


def band_changes_after_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all exports, rescore history and return the sales whose risk band changed."""
    history = ScoredHistory(
        spark, new_scratch_path(spark, "refresh"), ModelBundle.load(spark, data_dir)
    )
    history.start_from(read_ledger(spark, data_dir), read_orders(spark, data_dir))
    return history.refresh(read_table(spark, data_dir, "export_files"))


def open_sale_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outcomes of previously open sales by risk band, using later depot exports."""
    postings = Exports.parse(
        read_table(spark, data_dir, "export_files"), LEDGER_FEED
    ).rows
    open_sales = _score_sales(spark, data_dir, only=portfolio.is_undecided())
    return outcomes_by_band(
        open_sales, latest_reports(payment_reports(materialize(postings)))
    )


def missing_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by ablation, rescoring history with each feature set to 0."""
    return zero_ablation_impact(*_load_sales_features_and_model(spark, data_dir))
