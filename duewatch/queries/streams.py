"""Queries that run the streaming jobs until all input in the data directory is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.models.bundle import ModelBundle
from duewatch.runtime import new_scratch_path
from duewatch.schemas import BATCHES, LEDGER, ORDERS, REQUESTS
from duewatch.sources.csv_exports import EXPORT_FILES
from duewatch.sources.tables import read_orders
from duewatch.streaming import scoring, upkeep
from duewatch.streaming.jobs import Arrivals
from duewatch.streaming.matching import stream_join_sales_to_orders


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each streamed request and, if it is scorable, its prediction."""
    requests = Arrivals.of_table(spark, data_dir, "score_requests", REQUESTS).stream()
    bundle = ModelBundle.load(spark, data_dir)
    job = scoring.answer_arriving_requests(
        requests, bundle, new_scratch_path(spark, "request-stream")
    )
    return job.result().drop("received_at", "bundle_id")


def stream_score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed request batches and return each element's status and prediction."""
    batches = Arrivals.of_table(spark, data_dir, "batch_requests", BATCHES).stream()
    bundle = ModelBundle.load(spark, data_dir)
    job = scoring.answer_arriving_batches(
        batches, bundle, new_scratch_path(spark, "batch-stream")
    )
    return job.result().drop("faults", "received_at")


def stream_hourly_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct requests by hour and risk band, including rejected requests."""
    requests = Arrivals.of_table(spark, data_dir, "score_requests", REQUESTS).stream()
    bundle = ModelBundle.load(spark, data_dir)
    job = scoring.count_hourly_outcomes(
        requests, bundle, new_scratch_path(spark, "hourly-counts")
    )
    return job.result().drop("slot")


def stream_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's latest payment status and overdue label from streamed ledger files."""
    files = Arrivals.of_table(spark, data_dir, "export_files", EXPORT_FILES).stream()
    job = upkeep.maintain_latest_postings(
        files, new_scratch_path(spark, "posting-stream")
    )
    return job.result().drop("received_at")


def stream_distributor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each distributor's payment profile from the order stream."""
    orders = Arrivals.of_table(spark, data_dir, "sales_transactions", ORDERS).stream()
    return upkeep.maintain_distributor_profiles(
        orders, new_scratch_path(spark, "profile-stream")
    ).result()


def stream_sku_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each SKU's overdue rate and risk class from the ledger stream."""
    ledger = Arrivals.of_table(spark, data_dir, "financial_tracking", LEDGER).stream()
    orders = read_orders(spark, data_dir)
    return upkeep.maintain_sku_classes(
        ledger, orders, new_scratch_path(spark, "class-stream")
    ).result()


def stream_match_sales_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join of sales to orders, keeping the overdue flag from each side."""
    ledger = Arrivals.of_table(spark, data_dir, "financial_tracking", LEDGER).stream()
    orders = Arrivals.of_table(spark, data_dir, "sales_transactions", ORDERS).stream()
    return stream_join_sales_to_orders(
        ledger, orders, new_scratch_path(spark, "pair-stream")
    ).result()
