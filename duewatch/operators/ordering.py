"""Exact running totals over groups of any size.

A window over a whole group runs in a single task, so use this module to rank every row instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.runtime import materialize

_RANGE_COLUMN = "_range"
_OFFSET_COLUMN = "_opening"


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total ``<col>_so_far`` and a group total ``<col>_total``.

    Rows are range-partitioned into roughly equal sizes, regardless of skew. Each partition is then
    summed independently, starting from an offset: the sum of the preceding partitions.

    ``group_by`` and ``order_by`` together should uniquely identify a row, so aggregate ties first.
    """
    # Range bounds are sampled. Materialize so that both downstream reads see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )

    subtotals = partitioned.groupBy(*group_by, _RANGE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        *group_by,
        _RANGE_COLUMN,
        F.lit(True).alias(_OFFSET_COLUMN),
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols],
        *[F.sum(name).over(preceding_window).alias(name) for name in sum_cols],
    )

    running_window = (
        Window.partitionBy(*group_by, _RANGE_COLUMN)
        .orderBy(F.asc_nulls_last(_OFFSET_COLUMN), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in sum_cols
    }
    group_totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in sum_cols
    }
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        # One range per task. Hash partitioning would assign several ranges to some tasks.
        .repartitionById(max(2, len(partitioned.inputFiles())), _RANGE_COLUMN)
        .withColumns(running_totals | group_totals)
        .filter(F.col(_OFFSET_COLUMN).isNull())
        .drop(_RANGE_COLUMN, _OFFSET_COLUMN)
    )
