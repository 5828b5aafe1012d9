"""Row-level features of a sale and its order. NaN inputs must already be replaced with null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import flag, zero_if_null, safe_divide


def margin_features() -> dict[str, Column]:
    """Build margin, markup and discount features. Null amounts default to no margin or markup."""
    margin_ratio = safe_divide("gross_margin", "total_value")
    return {
        "margin_pct": margin_ratio,
        "price_to_cost_ratio": safe_divide("selling_price", "unit_cost", default=1.0),
        "is_negative_margin": flag(F.col("gross_margin") < 0),
        # Adding 0.0 normalizes the -0.0 produced by a zero discount times a negative margin.
        "discount_x_margin": F.col("discount_pct") * margin_ratio + 0.0,
    }


def delivery_features() -> dict[str, Column]:
    """Build delivery features. A sale with no order defaults to full delivery at ``total_value``."""
    return {
        "fulfillment_rate_pct": F.coalesce("fulfillment_rate_pct", F.lit(100.0)),
        "is_partial_delivery": flag(F.col("is_partial_delivery").cast("boolean")),
        "qty_gap": zero_if_null("qty_ordered") - zero_if_null("qty_delivered"),
        "transaction_value": F.coalesce("transaction_value", "total_value"),
    }
