"""Schemas for the input tables and model features, with column validation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableSchema:
    """A table's column names and Spark types. Columns not listed in ``optional`` are required."""

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def requiring(self, *names: str) -> TableSchema:
        """Return a copy of this schema with the given optional columns marked as required."""
        return TableSchema(
            self.name, self.types, tuple(c for c in self.optional if c not in names)
        )


# One row per posting. ``reference_id`` is a foreign key to orders.
LEDGER = TableSchema(
    "ledger",
    {
        "transaction_id": "bigint",
        "date": "date",
        "sku_id": "bigint",
        "transaction_type": "string",
        "channel": "string",
        "region": "string",
        "category": "string",
        "quantity": "bigint",
        "unit_cost": "double",
        "selling_price": "double",
        "total_value": "double",
        "gross_margin": "double",
        "discount_pct": "double",
        "payment_status": "string",
        "days_to_payment": "double",
        "reference_id": "bigint",
        "remarks": "string",
    },
    optional=("category", "remarks"),
)

# Nominally one row per order, but amended orders produce duplicate ``order_id`` values.
ORDERS = TableSchema(
    "orders",
    {
        "order_id": "bigint",
        "order_date": "date",
        "sku_id": "bigint",
        "channel": "string",
        "region": "string",
        "distributor_id": "bigint",
        "qty_ordered": "double",
        "qty_delivered": "double",
        "fulfillment_rate_pct": "double",
        "is_partial_delivery": "boolean",
        "unit_cost": "double",
        "selling_price_per_unit": "double",
        "discount_pct": "double",
        "total_revenue": "double",
        "gross_margin": "double",
        "payment_status": "string",
        "days_to_payment": "double",
        "transaction_type": "string",
    },
    optional=("order_date",),
)

# The 22 input fields for a sale, in model input order.
FIELDS = TableSchema(
    "transactions",
    {
        "discount_pct": "double",
        "total_value": "double",
        "gross_margin": "double",
        "quantity": "bigint",
        "price_to_cost_ratio": "double",
        "is_negative_margin": "bigint",
        "discount_x_margin": "double",
        "margin_pct": "double",
        "channel": "string",
        "region": "string",
        "category": "string",
        "transaction_type": "string",
        "vendor_class": "bigint",
        "rolling_avg_delay": "double",
        "rolling_overdue_rate": "double",
        "payment_volatility": "double",
        "dist_txn_count": "bigint",
        "dist_avg_value": "double",
        "fulfillment_rate_pct": "double",
        "is_partial_delivery": "bigint",
        "qty_gap": "double",
        "transaction_value": "double",
    },
)

# Scoring request logs. ``body`` is the raw JSON payload: one object, or an array for batches.
REQUESTS = TableSchema(
    "requests",
    {"request_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
)
BATCHES = TableSchema(
    "batches", {"batch_id": "bigint", "received_at": "timestamp_ntz", "body": "string"}
)

LABEL = "overdue_flag"
IDENTIFIERS = ("transaction_id", "sku_id", "reference_id", "order_id", "distributor_id")
TEXT_FIELDS = tuple(name for name, dtype in FIELDS.types.items() if dtype == "string")
NUMBER_FIELDS = tuple(name for name in FIELDS.types if name not in TEXT_FIELDS)
ENCODED_COLUMNS = {field: f"{field}_enc" for field in TEXT_FIELDS}
FEATURES = tuple(ENCODED_COLUMNS.get(name, name) for name in FIELDS.types)

# Distributor profile measures. Despite their names, the ``rolling_*`` columns span all its orders.
PROFILE_MEASURES = (
    "rolling_avg_delay",
    "rolling_overdue_rate",
    "payment_volatility",
    "dist_txn_count",
    "dist_avg_value",
)


class SchemaError(ValueError):
    """Raised when an input lacks required columns or has columns that a job would overwrite."""


def require_columns(*inputs: tuple[DataFrame, TableSchema]) -> None:
    """Raise a single ``SchemaError`` listing any required columns missing from the inputs."""
    errors = []
    for df, schema in inputs:
        missing = sorted(set(schema.required).difference(df.columns))
        if missing:
            errors.append(f"missing from {schema.name}: {', '.join(missing)}")
    if errors:
        raise SchemaError("Required columns are " + "; ".join(errors))


def forbid_columns(
    df: DataFrame, schema: TableSchema, derived_columns: Iterable[str]
) -> None:
    """Raise ``SchemaError`` if input and derived columns collide (case-insensitive, like Spark)."""
    reserved = {name.lower() for name in derived_columns}
    collisions = sorted(name for name in df.columns if name.lower() in reserved)
    if collisions:
        raise SchemaError(
            f"Extra {schema.name} columns collide with derived ones: {', '.join(collisions)}"
        )
