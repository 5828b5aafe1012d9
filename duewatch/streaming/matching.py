"""Stream-stream join of sales to their orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.features import delivery_features
from duewatch.operators.matching import (
    ORDER_COLUMNS,
    ROWS_PER_SALT,
    OrderMatcher,
    order_join_condition,
)
from duewatch.operators.sales import label_sales, prepare_sale_orders
from duewatch.runtime import cached, run_concurrently, scratch_tables
from duewatch.schemas import LABEL
from duewatch.sources.stored import AppendTable, CompactedTable
from duewatch.streaming.jobs import StreamJob, start


def stream_join_sales_to_orders(
    ledger: DataFrame,
    orders: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> StreamJob:
    """Append every sale-order match to ``pairs``, regardless of arrival order or lateness.

    Spark cannot split a skewed key in a stream-stream join, so both sides are persisted to tables.
    Each micro-batch is joined to them as a batch query, which re-measures key skew.
    """
    spark = ledger.sparkSession
    pairs_table = AppendTable(spark, f"{output_dir}/pairs")
    sales_table = CompactedTable(spark, f"{output_dir}/sales")
    orders_table = CompactedTable(spark, f"{output_dir}/orders")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def join_to_orders(sales_df: DataFrame, orders_df: DataFrame) -> DataFrame:
            matcher = OrderMatcher.measure(sales_df, orders_df, rows_per_salt, store)
            return _select_pair_columns(
                matcher.join(sales_df, orders_df).filter(F.isnotnull("is_overdue"))
            )

        def filter_to_batch_keys(
            stored_df: DataFrame, new_df: DataFrame, join_key: str
        ) -> DataFrame:
            """Semi-join stored rows to the batch's keys, materialized so their size is known."""
            return store(
                stored_df.join(
                    store(new_df.select(join_key).distinct()),
                    order_join_condition(),
                    "semi",
                )
            )

        with cached(batch_df), scratch_tables(spark) as store:
            new_sales = batch_df.filter(F.isnotnull("sale")).select("sale.*")
            new_orders = batch_df.filter(F.isnotnull("order")).select("order.*")
            run_concurrently(
                spark,
                partial(sales_table.add, new_sales, batch_id),
                partial(orders_table.add, new_orders, batch_id),
            )
            all_orders = orders_table.read(before=batch_id + 1)
            matches = join_to_orders(
                new_sales, filter_to_batch_keys(all_orders, new_sales, "reference_id")
            )
            if batch_id:
                prior_sales = filter_to_batch_keys(
                    sales_table.read(before=batch_id), new_orders, "order_id"
                )
                matches = matches.union(join_to_orders(prior_sales, new_orders))
            pairs_table.append(matches, batch_id)

    sale = F.struct("transaction_id", "date", "sku_id", "reference_id", LABEL).alias(
        "sale"
    )
    order = F.struct(*ORDER_COLUMNS, "is_overdue").alias("order")
    streams = label_sales(ledger).select(sale), prepare_sale_orders(orders).select(
        order
    )
    combined = DataFrame.unionByName(*streams, allowMissingColumns=True)
    return StreamJob(
        start(combined, write_batch, output_dir, trigger_interval), pairs_table
    )


def _select_pair_columns(matched_df: DataFrame) -> DataFrame:
    return matched_df.select(
        "transaction_id",
        "sku_id",
        "order_id",
        "distributor_id",
        LABEL,
        F.col("is_overdue").alias("order_overdue"),
        delivery_features()["qty_gap"].alias("qty_gap"),
    )
