"""Queries that score new transactions, files and requests with the model in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.models.bundle import ModelBundle
from duewatch.models.explain import mean_contributions, top_reasons
from duewatch.models.scoring import PREDICTION_COLUMNS, with_status
from duewatch.operators.encoding import find_unseen_values
from duewatch.operators.feature_table import PaymentHistory, prepare_inputs
from duewatch.plans import ingest, scoring
from duewatch.runtime import new_scratch_path, repartition_if_needed
from duewatch.sources.requests import parse_requests
from duewatch.sources.tables import read_ledger, read_orders, read_table


def score_transaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode, score and band prepared transactions, quarantining rows with unseen categories."""
    transactions = read_table(spark, data_dir, "new_transactions")
    bundle = ModelBundle.load(spark, data_dir)
    return scoring.score_transactions(
        transactions, bundle, new_scratch_path(spark, "transactions")
    )


def score_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prepared transaction's prediction, or the field that has an unseen category."""
    records = repartition_if_needed(read_table(spark, data_dir, "new_transactions"))
    scored = scoring.score_records(records, ModelBundle.load(spark, data_dir))
    return scored.select("transaction_id", "unseen_field", *PREDICTION_COLUMNS)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary values in new transactions and the rows they make unscorable."""
    transactions = read_table(spark, data_dir, "new_transactions")
    return find_unseen_values(
        transactions, ModelBundle.load(spark, data_dir).vocabularies
    )


def high_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase the score of each high-risk new transaction."""
    transactions = read_table(spark, data_dir, "new_transactions")
    return top_reasons(transactions, ModelBundle.load(spark, data_dir))


def mean_feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean contribution on new transactions and how often it ranks first."""
    transactions = read_table(spark, data_dir, "new_transactions")
    return mean_contributions(transactions, ModelBundle.load(spark, data_dir))


def score_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score and band for each record in the prepared transaction CSVs."""
    files = read_table(spark, data_dir, "export_files")
    bundle = ModelBundle.load(spark, data_dir)
    scored = scoring.score_files(
        spark, files, bundle, new_scratch_path(spark, "scored-files")
    )
    return scored.select(
        "file_id", "row_no", "transaction_id", "risk_score", "risk_band"
    )


def score_exported_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and band raw exported postings using features derived from stored history."""
    output_dir = new_scratch_path(spark, "scored-exports")
    orders = read_orders(spark, data_dir)
    history = PaymentHistory.learn(
        *prepare_inputs(read_ledger(spark, data_dir), orders)
    )
    history.save(f"{output_dir}/history")
    files = read_table(spark, data_dir, "export_files")
    bundle = ModelBundle.load(spark, data_dir)
    return scoring.score_ledger_exports(
        files, orders, history, bundle, output_dir
    ).select(
        "file_id",
        "row_no",
        "transaction_id",
        "order_id",
        "distributor_id",
        "vendor_class",
        "rolling_avg_delay",
        "risk_score",
        "risk_band",
    )


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON requests into typed rows of 22 fields, quarantining invalid requests."""
    requests = read_table(spark, data_dir, "score_requests")
    return ingest.load_requests(requests, new_scratch_path(spark, "requests"))


def request_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all field-level validation errors for rejected requests."""
    parsed = parse_requests(
        repartition_if_needed(read_table(spark, data_dir, "score_requests"))
    )
    validated = with_status(parsed, ModelBundle.load(spark, data_dir))
    # With an inner explode, Spark would infer a filter, push it down and parse every body twice.
    errors = validated.select("request_id", F.inline_outer("faults"))
    return errors.filter(F.isnotnull("field")).distinct()


def score_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, band, probability and threshold for each scorable logged request."""
    requests = read_table(spark, data_dir, "score_requests")
    bundle = ModelBundle.load(spark, data_dir)
    return scoring.score_requests(requests, bundle, new_scratch_path(spark, "answers"))


def score_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and prediction for each element of every fully valid logged batch."""
    batches = read_table(spark, data_dir, "batch_requests")
    bundle = ModelBundle.load(spark, data_dir)
    return scoring.score_batches(
        batches, bundle, new_scratch_path(spark, "batch-answers")
    )
