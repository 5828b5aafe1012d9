"""Queries that validate, load and merge depot CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.plans import ingest
from duewatch.runtime import new_scratch_path
from duewatch.schemas import TableSchema
from duewatch.sources.csv_exports import (
    LEDGER_FEED,
    ORDERS_FEED,
    Exports,
    check_headers,
)
from duewatch.sources.tables import read_ledger, read_orders, read_table


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def _load_feed(spark: SparkSession, data_dir: str, feed: TableSchema) -> DataFrame:
    records = ingest.load_feed(
        spark,
        _read_export_files(spark, data_dir),
        feed,
        new_scratch_path(spark, feed.name),
    )
    return records.select("file_id", "row_no", *feed.columns)


def validate_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against its feed schema and list all missing required columns."""
    return check_headers(
        _read_export_files(spark, data_dir).select("file_id", "feed", "content")
    )


def load_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger CSVs into one typed DataFrame, quarantining invalid files and records."""
    return _load_feed(spark, data_dir, LEDGER_FEED)


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order CSVs into one typed DataFrame, quarantining invalid files and records."""
    return _load_feed(spark, data_dir, ORDERS_FEED)


def export_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected ledger and order records, each with its first invalid field."""
    files = _read_export_files(spark, data_dir)
    ledger_exports, order_exports = (
        Exports.parse(files, feed) for feed in (LEDGER_FEED, ORDERS_FEED)
    )
    return ledger_exports.rejected_records.unionByName(
        order_exports.rejected_records
    ).select("file_id", "row_no", "feed", "reason", "column_name", "cell_text")


def features_from_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table using only the ledger and order CSV exports."""
    return ingest.features_from_exports(
        _read_export_files(spark, data_dir), new_scratch_path(spark, "features")
    )


def upsert_ledger_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and restated postings from all exports and return the updated ledger."""
    ledger = ingest.StoredLedger(spark, new_scratch_path(spark, "ledger"))
    ledger.start_from(read_ledger(spark, data_dir))
    return ledger.merge(
        Exports.load(spark, _read_export_files(spark, data_dir), LEDGER_FEED)
    ).read()


def merge_orders_into_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exported orders into the stored distributor profiles by month and return the result."""
    profiles = ingest.StoredProfiles(spark, new_scratch_path(spark, "profiles"))
    profiles.start_from(read_orders(spark, data_dir))
    order_exports = Exports.load(
        spark, _read_export_files(spark, data_dir), ORDERS_FEED
    )
    return profiles.merge_by_month(order_exports.rows).read()
