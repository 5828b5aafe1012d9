"""Metrics to monitor between training runs: drift, quantiles and late payment prevalence."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import to_model_input, null_if_nan
from duewatch.operators.encoding import field_text
from duewatch.operators.quantiles import Distribution
from duewatch.runtime import create_single_column_df, materialize
from duewatch.schemas import FIELDS, NUMBER_FIELDS, TEXT_FIELDS, require_columns

_DRIFT_BINS = 10
_MIN_BIN_FRACTION = 0.000001

# Relative rank error for quantiles is 1 / accuracy; HLL error is about 0.8% at 2^14 buckets.
_QUANTILE_ACCURACY = 10_000
_DISTINCT_BUCKET_BITS = 14


def population_stability(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the population stability index ``psi`` of each of the 22 fields.

    Categorical fields have one bin per value. Numeric fields are binned at the exact deciles of
    ``baseline``. The index is null if either input is empty.
    """
    require_columns((baseline, FIELDS), (current, FIELDS))
    numeric_cols = [to_model_input(F.col(name)).alias(name) for name in NUMBER_FIELDS]
    text_cols = [field_text(name).alias(name) for name in TEXT_FIELDS]
    baseline = materialize(baseline.select(*numeric_cols, *text_cols))
    current = current.select(*numeric_cols, *text_cols)
    combined = baseline.withColumn("is_base", F.lit(True)).union(
        current.select("*", F.lit(False))
    )

    def bin_fraction(df: DataFrame, condition: Column) -> Column:
        fraction = F.try_divide(F.count_if(condition), F.lit(df.count()))
        return F.when(fraction < _MIN_BIN_FRACTION, _MIN_BIN_FRACTION).otherwise(
            fraction
        )

    expected = bin_fraction(baseline, F.col("is_base"))
    actual = bin_fraction(current, ~F.col("is_base"))
    return (
        combined.withColumns(_decile_bins(baseline))
        .unpivot("is_base", FIELDS.columns, "field", "bin")
        .groupBy("field", "bin")
        .agg(((actual - expected) * F.log(actual / expected)).alias("term"))
        .unionByName(
            create_single_column_df(baseline.sparkSession, "field", FIELDS.columns),
            allowMissingColumns=True,
        )
        .groupBy("field")
        .agg(F.sum("term").alias("psi"))
    )


def _decile_bins(baseline: DataFrame) -> dict[str, Column]:
    """Bin numeric fields by ``baseline`` deciles, labelling bins by their inclusive upper edge."""
    distribution = Distribution(baseline, {name: F.col(name) for name in NUMBER_FIELDS})
    row_count = distribution.size(NUMBER_FIELDS[0])
    ranks = [
        math.ceil(Fraction(step * row_count, _DRIFT_BINS))
        for step in range(1, _DRIFT_BINS)
    ]
    deciles = distribution.values_at(product(NUMBER_FIELDS, ranks))

    def assign_bin(name: str) -> Column:
        edges = sorted({edge for (field, _), edge in deciles.items() if field == name})
        bin_exprs = [F.when(F.col(name) <= edge, str(edge)) for edge in edges]
        return F.coalesce(*bin_exprs, F.lit("above"))

    return {name: assign_bin(name) for name in NUMBER_FIELDS}


def approximate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate each feature's quantiles in one pass without a sort, ignoring null and NaN."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarise_feature(name: str) -> Column:
        value = null_if_nan(F.col(name).cast("double"))
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("value_count"),
            F.percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )

    return (
        df.agg(F.array(*map(summarise_feature, features)).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "*",
            F.posexplode(F.lit(list(percentiles))).alias("position", "quantile_pct"),
        )
        .select(
            "feature",
            "quantile_pct",
            "value_count",
            F.get("estimates", "position").alias("estimate"),
        )
    )


def late_distributors_by_month(orders: DataFrame) -> DataFrame:
    """Count total and late sale orders and distributors per month, with an 'all' rollup row.

    Distinct distributor counts are HyperLogLog estimates.
    """
    late_distributor = F.when(F.col("is_overdue") == 1, F.col("distributor_id"))
    monthly = (
        orders.dropna(subset=["distributor_id", "order_date"])
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("is_overdue").alias("late_orders"),
            F.hll_sketch_agg("distributor_id", _DISTINCT_BUCKET_BITS).alias("buyers"),
            F.hll_sketch_agg(late_distributor, _DISTINCT_BUCKET_BITS).alias(
                "late_buyers"
            ),
        )
    )
    return (
        monthly.rollup(F.date_format("month", "yyyy-MM").alias("order_month"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("late_orders").alias("late_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("distributors"),
            F.hll_sketch_estimate(F.hll_union_agg("late_buyers")).alias(
                "late_distributors"
            ),
        )
        .fillna("all", ["order_month"])
    )
