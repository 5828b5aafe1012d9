"""Refresh the scored history as new exports arrive, without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.models.bundle import ModelBundle
from duewatch.models.scoring import with_scores
from duewatch.operators.feature_table import build_feature_table
from duewatch.operators.portfolio import band_changes
from duewatch.plans.ingest import StoredLedger, StoredOrders, load_both_feeds
from duewatch.runtime import run_concurrently, repartition_if_needed
from duewatch.sources.stored import AppendTable


class ScoredHistory:
    """The ledger, orders and scores of all sales, stored under ``base_dir``.

    Merging a file is idempotent, so an interrupted refresh can safely be rerun.
    """

    def __init__(self, spark: SparkSession, base_dir: str, bundle: ModelBundle) -> None:
        self.spark, self.bundle = spark, bundle
        self.ledger = StoredLedger(spark, base_dir)
        self.orders = StoredOrders(spark, base_dir)
        self._scores = AppendTable(spark, f"{base_dir}/scored_history")

    def start_from(self, ledger: DataFrame, orders: DataFrame) -> ScoredHistory:
        """Store and score the initial ledger and orders, unless already initialized."""
        run_concurrently(
            self.spark,
            lambda: self.ledger.start_from(ledger),
            lambda: self.orders.start_from(orders),
        )
        if not self._scores.versions():
            self._rescore()
        return self

    def refresh(self, files: DataFrame) -> DataFrame:
        """Merge export files, recompute all scores, and return the sales whose risk band changed.

        Profiles and product classes are recomputed from the merged tables, so sales absent from the
        files may also change band. Restated sales include the ``source_file_id`` that updated them.
        """
        postings, orders = load_both_feeds(files)
        run_concurrently(
            self.spark,
            lambda: self.ledger.merge(postings),
            lambda: self.orders.merge(orders),
        )
        previous_df = self.read()
        self._rescore()
        lineage_df = self.ledger.read().select("transaction_id", "source_file_id")
        restated_df = lineage_df.filter(F.isnotnull("source_file_id"))
        return band_changes(previous_df, self.read()).join(
            restated_df, "transaction_id", "left"
        )

    def read(self) -> DataFrame:
        """Read the latest feature rows with their unrounded ``risk_score`` and ``risk_band``."""
        return self._scores.read(max(self._scores.versions(), default=0))

    def _rescore(self) -> None:
        features = build_feature_table(
            self.ledger.read().drop("source_file_id"), self.orders.read()
        )
        scored_df = with_scores(
            repartition_if_needed(features.rows), self.bundle, rounded=False
        )
        self._scores.append(scored_df, max(self._scores.versions(), default=-1) + 1)
