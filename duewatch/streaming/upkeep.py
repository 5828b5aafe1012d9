"""Streaming jobs that incrementally maintain postings, distributor profiles and SKU classes."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.operators.matching import find_duplicate_order_ids
from duewatch.operators.products import classify_skus, sku_counts
from duewatch.operators.profiles import distributor_profiles
from duewatch.operators.sales import label_sales, prepare_sale_orders
from duewatch.plans.ingest import latest_reports, payment_reports, unmergeable
from duewatch.runtime import run_concurrently, materialize, scratch_tables
from duewatch.schemas import LABEL
from duewatch.sources.csv_exports import LEDGER_FEED
from duewatch.sources.stored import AppendTable, KeyedTable
from duewatch.streaming.jobs import StreamJob, exports_of, start


def maintain_latest_postings(
    files: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamJob:
    """Upsert the latest payment state and label per ID from new ledger files into ``postings``.

    Rejected files, invalid records and records without an ID go to tables under ``quarantine``.
    """
    spark = files.sparkSession
    postings = KeyedTable(
        spark, f"{output_dir}/postings", "transaction_id", latest_reports
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark) as store:
            exports = exports_of(batch_df, LEDGER_FEED, store)
            exports = replace(exports, records=store(exports.records))
            reports = payment_reports(exports.rows)
            quarantine_writes = [
                partial(
                    AppendTable(spark, f"{output_dir}/quarantine/{name}").append,
                    df,
                    batch_id,
                )
                for name, df in unmergeable(exports).items()
            ]
            run_concurrently(
                spark, partial(postings.upsert, reports, batch_id), *quarantine_writes
            )

    ledger_files = files.filter(F.col("feed") == LEDGER_FEED.name)
    return StreamJob(
        start(ledger_files, write_batch, output_dir, trigger_interval), postings
    )


def maintain_distributor_profiles(
    orders: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamJob:
    """Upsert each distributor's five metrics, over all orders received, into ``profiles``."""
    table = KeyedTable(orders.sparkSession, f"{output_dir}/profiles", "distributor_id")
    profiles = distributor_profiles(prepare_sale_orders(orders))
    return StreamJob(
        start(profiles, table.upsert, output_dir, trigger_interval, mode="update"),
        table,
    )


def maintain_sku_classes(
    ledger: DataFrame,
    orders: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain ``sku_classes`` from a streaming ledger and a static orders table read at startup.

    Each micro-batch is joined and aggregated as a batch query, where Spark can still split a
    skewed ``reference_id``. Its counts are then added to the stored totals.
    """
    table = KeyedTable(
        ledger.sparkSession, f"{output_dir}/sku_classes", "sku_id", classify_skus
    )
    duplicate_order_ids = materialize(
        find_duplicate_order_ids(prepare_sale_orders(orders))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(sku_counts(batch_df, duplicate_order_ids), batch_id)

    sales = label_sales(ledger).select("sku_id", "reference_id", LABEL)
    return StreamJob(start(sales, write_batch, output_dir, trigger_interval), table)
