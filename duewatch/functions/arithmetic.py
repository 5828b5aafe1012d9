"""Arithmetic helpers with explicit handling of nulls, NaN and division by zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_if_nan(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise treat NaN as greater than any threshold."""
    return F.nanvl(value, F.lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: null_if_nan(column(name)) for name in float_cols})


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def to_model_input(value: Column) -> Column:
    """Cast to double for use as a model input, replacing null and NaN with 0."""
    return zero_if_null(null_if_nan(value.cast("double")))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0.0
) -> Column:
    """Divide, returning ``default`` if either operand is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform integer division, which stays exact for counts beyond double precision."""
    return F.call_function("div", numerator, denominator)


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back. Differs from ``bround``, which rounds in decimal."""
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def probability_bin(probability: Column, num_bins: int) -> Column:
    """Count the bin edges (the doubles 1/num_bins, 2/num_bins, ...) at or below ``probability``.

    Flooring the product would put edge values in the wrong bin: 0.29 * 100 is just under 29.
    """
    nearest_edge = F.rint(probability * num_bins)
    return (nearest_edge - flag(probability < nearest_edge / num_bins)).cast("int")


def log_bin(value: Column, bins_per_log_unit: int) -> list[Column]:
    """Return sign and log-magnitude grouping keys that bin any number on a logarithmic scale."""
    return [F.signum(value), F.floor(F.log(F.abs(value)) * bins_per_log_unit)]


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def logit(probability: Column, eps: float = 1e-9) -> Column:
    """Convert a probability to log-odds, clipping it to ``[eps, 1 - eps]`` for a finite result."""
    clipped = F.least(F.greatest(probability, F.lit(eps)), F.lit(1 - eps))
    return F.log(clipped / (1.0 - clipped))
