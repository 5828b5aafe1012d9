"""Filter the ledger and orders to the model's training inputs: labelled sales and sale orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import flag, replace_nan_with_null
from duewatch.functions.payment import (
    has_sale_type,
    is_late,
    is_real_sale,
    overdue_flag,
)
from duewatch.operators.ordering import with_running_totals
from duewatch.schemas import LABEL, LEDGER, ORDERS, require_columns
from duewatch.settings import UNKNOWN


def label_sales(ledger: DataFrame) -> DataFrame:
    """Filter a batch or streaming ledger to real sales and append the ``overdue_flag`` column."""
    require_columns((ledger, LEDGER))
    return (
        replace_nan_with_null(ledger.filter(is_real_sale()))
        .fillna(UNKNOWN, ["channel", "region"])
        .withColumn(LABEL, overdue_flag())
    )


def prepare_sale_orders(orders: DataFrame) -> DataFrame:
    """Filter to sale orders and add the delivered ``transaction_value`` and ``is_overdue``.

    Unlike the ledger's label, ``is_overdue`` depends only on the day count and ignores write-offs.
    """
    require_columns((orders, ORDERS))
    return replace_nan_with_null(orders.filter(has_sale_type())).withColumns(
        {
            "transaction_value": F.col("selling_price_per_unit")
            * F.col("qty_delivered"),
            "is_overdue": flag(is_late()),
        }
    )


def sort_orders_by_date(orders: DataFrame) -> DataFrame:
    """Sort orders by date and id, nulls last, and add ``sort_rank``. Ties get the same rank."""
    join_key = F.struct("order_date", "order_id")
    key_counts_df = orders.groupBy("order_date", "order_id").agg(
        F.count("*").alias("orders")
    )
    sort_keys = [F.asc_nulls_last("order_date"), F.asc_nulls_last("order_id")]
    ranks_df = with_running_totals(key_counts_df, [], sort_keys, ["orders"]).select(
        join_key.alias("_key"),
        (F.col("orders_so_far") - F.col("orders") + 1).alias("sort_rank"),
    )
    # Use the source partition id as a tiebreaker so Spark can split a skewed key across tasks.
    return (
        orders.withColumns({"_key": join_key, "_source": F.spark_partition_id()})
        .join(ranks_df, "_key")
        .orderBy("sort_rank", "_source")
        .drop("_key", "_source")
    )
