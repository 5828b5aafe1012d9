"""Business rules for identifying sales, flagging late and overdue payments, and classifying risk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import flag, null_if_nan, round_half_even
from duewatch.settings import (
    HIGH_FROM,
    OVERDUE_DAYS,
    SALE,
    SKU_CLASS_EDGES,
    VERY_HIGH_FROM,
    WRITTEN_OFF,
)

HIGH_RISK_BANDS = ("High", "Very High")


def has_sale_type() -> Column:
    """Check whether a posting or order has the sale transaction type (exact match only)."""
    return F.col("transaction_type") == SALE


def is_real_sale() -> Column:
    """Check whether a posting is a sale with a positive quantity."""
    return has_sale_type() & (F.col("quantity") > 0)


def is_late(cutoff_days: int = OVERDUE_DAYS) -> Column:
    """Check whether days to payment (or days outstanding) exceed the cutoff. Null if missing."""
    return null_if_nan("days_to_payment") > cutoff_days


def overdue_flag(cutoff_days: int = OVERDUE_DAYS) -> Column:
    """Return the label: 1 if the posting is late or written off, otherwise 0."""
    return flag(is_late(cutoff_days) | (F.col("payment_status") == WRITTEN_OFF))


def sku_class(overdue_rate: Column) -> Column:
    """Return a SKU's risk class (0 to 3): the number of thresholds its overdue rate exceeds."""
    return sum(flag(overdue_rate > edge) for edge in SKU_CLASS_EDGES)


def risk_band(probability: Column, threshold: float) -> Column:
    """Map an unrounded probability to its risk band, or null if the probability is null.

    A threshold of 0.5 or higher leaves the Medium band empty.
    """
    return (
        F.when(probability >= VERY_HIGH_FROM, "Very High")
        .when(probability >= HIGH_FROM, "High")
        .when(probability >= threshold, "Medium")
        .when(probability.isNotNull(), "Low")
    )


def risk_score(probability: Column, rounded: bool = True) -> Column:
    """Convert a probability to a percentage: two decimals for clients, unrounded for analysis."""
    score = probability * 100
    return round_half_even(score, 2) if rounded else score
