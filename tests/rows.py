"""Synthetic default rows and DataFrame builders, so tests override only the relevant fields."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duewatch.schemas import FIELDS, LEDGER, ORDERS, TableSchema

POSTING = {
    "transaction_id": 1,
    "date": date(2024, 3, 1),
    "sku_id": 10,
    "transaction_type": "SALE",
    "channel": "Online",
    "region": "Ixmere",
    "category": "Dairy",
    "quantity": 5,
    "unit_cost": 80.0,
    "selling_price": 100.0,
    "total_value": 500.0,
    "gross_margin": 100.0,
    "discount_pct": 10.0,
    "payment_status": "PAID",
    "days_to_payment": 30.0,
    "reference_id": 100,
    "remarks": None,
}

ORDER = {
    "order_id": 100,
    "order_date": date(2024, 2, 1),
    "sku_id": 10,
    "channel": "Online",
    "region": "Ixmere",
    "distributor_id": 7,
    "qty_ordered": 5.0,
    "qty_delivered": 4.0,
    "fulfillment_rate_pct": 80.0,
    "is_partial_delivery": True,
    "unit_cost": 80.0,
    "selling_price_per_unit": 100.0,
    "discount_pct": 10.0,
    "total_revenue": 400.0,
    "gross_margin": 80.0,
    "payment_status": "PAID",
    "days_to_payment": 30.0,
    "transaction_type": "SALE",
}

TRANSACTION = {
    "discount_pct": 10.0,
    "total_value": 500.0,
    "gross_margin": 100.0,
    "quantity": 5,
    "price_to_cost_ratio": 1.25,
    "is_negative_margin": 0,
    "discount_x_margin": 2.0,
    "margin_pct": 0.2,
    "channel": "Online",
    "region": "Ixmere",
    "category": "Dairy",
    "transaction_type": "SALE",
    "vendor_class": 1,
    "rolling_avg_delay": 48.0,
    "rolling_overdue_rate": 0.3,
    "payment_volatility": 20.0,
    "dist_txn_count": 31,
    "dist_avg_value": 9000.0,
    "fulfillment_rate_pct": 80.0,
    "is_partial_delivery": 1,
    "qty_gap": 1.0,
    "transaction_value": 400.0,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table_schema: TableSchema, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table_schema.types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def ledger_of(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build a ledger with one posting per mapping. IDs count up from 0 unless overridden."""
    rows = [
        {**POSTING, "transaction_id": n, **change} for n, change in enumerate(changes)
    ]
    return spark.createDataFrame(arrow_table(LEDGER, rows))


def orders_of(spark: SparkSession, *changes: Mapping) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(ORDERS, [{**ORDER, **change} for change in changes])
    )


def make_transactions_df(spark: SparkSession, *changes: Mapping) -> DataFrame:
    rows = [{**TRANSACTION, **change} for change in changes]
    return spark.createDataFrame(arrow_table(FIELDS, rows))


def write_csv(path: Path, *rows: Mapping) -> None:
    """Write a CSV file, using the keys of the first row as the header."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([rows[0].keys(), *[row.values() for row in rows]])


def values(df: DataFrame, column: str, order_by: str = "transaction_id") -> list:
    """Collect a column's values, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]
