"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside lambdas, Spark would otherwise re-evaluate the expression at every reference.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def ceil_divide(dividend: Column, divisor: int) -> Column:
    """Divide ``dividend`` by ``divisor``, rounding up to an integer."""
    return F.ceil(dividend / divisor).cast("int")
