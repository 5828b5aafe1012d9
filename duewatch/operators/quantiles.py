"""Exact medians and other order statistics for columns of any size, without a global sort.

Spark's exact ``percentile`` holds all distinct values of a column in one buffer. This module builds
a coarse histogram instead, then iteratively refines the bins that contain a target rank until each
has a single distinct value. This takes a few scans, and only the bin aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import log_bin

_COARSE_BINS_PER_LOG_UNIT = 64
REFINEMENT_BINS = 2048


class Distribution:
    """The distribution of non-null values in numeric fields of ``rows``, weighted by ``weight``.

    The input is scanned several times, so it should be stored or materialized.
    """

    def __init__(
        self,
        rows: DataFrame,
        fields: Mapping[str, Column],
        weight: Column | None = None,
    ) -> None:
        weighted_df = rows.select(
            (F.lit(1) if weight is None else weight).alias("weight"),
            *[value.alias(name) for name, value in fields.items()],
        )
        self._values = weighted_df.unpivot(
            "weight", list(fields), "field", "value"
        ).filter(F.isnotnull("value") & (F.col("weight") > 0))
        bin_keys = log_bin(F.col("value").cast("double"), _COARSE_BINS_PER_LOG_UNIT)
        self._coarse_bins = _compute_histogram(
            self._values.withColumn("below", F.lit(0)), *bin_keys
        )

    def size(self, field: str) -> int:
        """Return the total weight of a field's values."""
        return int(self._coarse_bins.weight[self._coarse_bins.field == field].sum())

    def values_at(
        self, ranks: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], float]:
        """Return the value for each (field, rank), omitting ranks outside 1 to :meth:`size`."""
        pending_ranks = pd.DataFrame(sorted(set(ranks)), columns=["field", "rank"])
        bins, values_by_rank = self._coarse_bins, {}
        while True:
            matched = bins.merge(pending_ranks, on="field")
            matched = matched[
                (matched["rank"] - matched.below).between(1, matched.weight)
            ]
            needs_refinement = matched.low < matched.high
            resolved = matched[~needs_refinement]
            unresolved = matched[needs_refinement]
            values_by_rank.update(
                zip(zip(resolved.field, resolved["rank"]), resolved.low)
            )
            if unresolved.empty:
                return values_by_rank
            pending_ranks = unresolved[["field", "rank"]]
            bins = self._subdivided(unresolved)

    def _subdivided(self, bins: pd.DataFrame) -> pd.DataFrame:
        """Split ``bins`` into finer bins. The input has at most one bin per target rank."""
        bounds = bins[["field", "low", "high", "rows", "below"]].drop_duplicates()
        bounds_df = self._values.sparkSession.createDataFrame(
            pa.table(bounds.reset_index(drop=True))
        )
        value = F.col("value")
        low = F.col("low")
        high = F.col("high")
        in_range_df = self._values.join(F.broadcast(bounds_df), "field").filter(
            value.between(low, high)
        )
        small_bin_value = F.when(F.col("rows") <= REFINEMENT_BINS, value)
        return _compute_histogram(
            in_range_df,
            F.floor((value - low) / (high - low) * REFINEMENT_BINS),
            small_bin_value,
        )


def _compute_histogram(values_df: DataFrame, *bin_keys: Column) -> pd.DataFrame:
    """Compute each bin's ``low``, ``high``, ``rows``, ``weight`` and total weight ``below`` it."""
    histogram_df = values_df.groupBy("field", "below", *bin_keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
        F.sum("weight").alias("weight"),
    )
    bins = histogram_df.toArrow().to_pandas().sort_values(["field", "low"])
    offset_in_parent = bins.groupby(["field", "below"]).weight.cumsum() - bins.weight
    return bins.assign(below=bins.below + offset_in_parent)


def exact_medians(
    rows: DataFrame,
    fields: Mapping[str, Column],
    weight: Column | None = None,
    lower: bool = False,
) -> dict[str, float]:
    """Return the exact median of each non-empty field. See :class:`Distribution` for arguments.

    For an even count, return the mean of the two middle values, or the smaller if ``lower`` is set.
    """
    distribution = Distribution(rows, fields, weight)
    sizes = {field: size for field in fields if (size := distribution.size(field))}
    lower_ranks = [(field, (size + 1) // 2) for field, size in sizes.items()]
    upper_ranks = (
        lower_ranks
        if lower
        else [(field, size // 2 + 1) for field, size in sizes.items()]
    )
    values = distribution.values_at(lower_ranks + upper_ranks)
    return {
        field: values[a] / 2 + values[b] / 2
        for field, a, b in zip(sizes, lower_ranks, upper_ranks)
    }
