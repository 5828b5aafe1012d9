"""Deterministic stratified split into a test set and training folds, with exact class proportions.

Each row gets a pseudo-random ``draw`` by hashing its values with the seed. Within each class, the
lowest draws form the test set and the subsequent ranges form the folds. To avoid a global sort, the
dozen or so range boundaries are looked up and each row is assigned by comparing its draw to them.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.operators.quantiles import Distribution
from duewatch.runtime import materialize
from duewatch.schemas import LABEL, NUMBER_FIELDS, PROFILE_MEASURES, TEXT_FIELDS
from duewatch.settings import DEFAULTS, TrainingSettings

# Row counts for label 0 and label 1.
ClassCounts = tuple[int, int]
_CLASSES = ("on_time", "overdue")

# Columns that identify a feature row. Learned features are derived from these and are excluded
# because floating-point averages vary slightly with Spark's summation order.
_FINGERPRINT_TEXT_COLUMNS = (
    "transaction_id",
    "order_id",
    "sku_id",
    "distributor_id",
    "date",
    *TEXT_FIELDS,
)
_FINGERPRINT_NUMERIC_COLUMNS = tuple(
    n for n in NUMBER_FIELDS if n not in (*PROFILE_MEASURES, "vendor_class")
)

COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class SplitQuotas:
    """Per-class row counts for the test set and each training fold."""

    test: ClassCounts
    folds: tuple[ClassCounts, ...]

    @classmethod
    def of(
        cls, counts: ClassCounts, settings: TrainingSettings = DEFAULTS
    ) -> SplitQuotas:
        """Compute the test quota, then distribute the remaining rows round-robin across folds.

        The test size is rounded up, and its overdue count is rounded half up.
        """
        total_rows, total_overdue = sum(counts), counts[1]
        test_rows = math.ceil(total_rows * Fraction(str(settings.test_share)))
        test_overdue = (
            (2 * test_rows * total_overdue + total_rows) // (2 * total_rows)
            if total_rows
            else 0
        )
        folds = []
        for fold in range(settings.folds):
            fold_rows = len(range(fold, total_rows - test_rows, settings.folds))
            fold_overdue = len(
                range(fold, total_overdue - test_overdue, settings.folds)
            )
            folds.append((fold_rows - fold_overdue, fold_overdue))
        return cls((test_rows - test_overdue, test_overdue), tuple(folds))

    def training(self, excluded_folds: Collection[int] = ()) -> ClassCounts:
        """Return the per-class training row counts, omitting ``excluded_folds``."""
        fold_counts = [
            counts
            for fold, counts in enumerate(self.folds)
            if fold not in excluded_folds
        ]
        return sum(counts[0] for counts in fold_counts), sum(
            counts[1] for counts in fold_counts
        )

    def run_ends(self, label: int) -> list[int]:
        """Return the last within-class rank of the test set, followed by that of each fold."""
        return list(accumulate(counts[label] for counts in (self.test, *self.folds)))


@dataclass(frozen=True)
class SplitRows:
    """A dataset with ``draw``, ``split`` and ``fold`` columns. ``fold`` is null for test rows."""

    rows: DataFrame
    quotas: SplitQuotas

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")


def class_counts(df: DataFrame) -> ClassCounts:
    """Count the rows of each class."""
    counts = dict(df.groupBy(LABEL).count().collect())
    return counts.get(0, 0), counts.get(1, 0)


def overdue_weights(counts: ClassCounts) -> tuple[float, float]:
    """Return class weights that scale the overdue class to the on-time class's total weight."""
    return 1.0, counts[0] / counts[1] if counts[1] else 1.0


def balanced_weights(counts: ClassCounts) -> tuple[float, float]:
    """Return class weights that upweight the minority class to match the majority class."""
    on_time_weight, overdue_weight = (
        max(counts) / count if count else 1.0 for count in counts
    )
    return on_time_weight, overdue_weight


def sale_fingerprint() -> Column:
    """Hash a joined sale's ids, text fields, and margin and delivery features."""
    values = [F.col(name).cast("string") for name in _FINGERPRINT_TEXT_COLUMNS]
    values += [F.col(name).cast("double") for name in _FINGERPRINT_NUMERIC_COLUMNS]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*values, *map(F.isnull, values))


def with_random_draws(
    df: DataFrame, fingerprint: Column, columns: Sequence[Column | str], seed: int
) -> DataFrame:
    """Select ``columns`` and add ``draw``, a pseudo-random 64-bit number.

    The draw does not depend on row order or partitioning. Exact duplicates still get independent
    draws: they are aggregated to a count, then exploded with a distinct index per copy. Heavily
    duplicated rows are exploded in chunks across several tasks to limit skew.
    """
    keyed_df = df.select(*columns, fingerprint.alias("_fingerprint"))
    counts_df = keyed_df.groupBy(*keyed_df.columns).agg(F.count("*").alias("_last"))
    is_hot_key = F.col("_last") > COPIES_PER_CHUNK
    chunks_df = (
        counts_df.filter(is_hot_key)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), "_last", F.lit(COPIES_PER_CHUNK)))
        )
        .withColumn("_last", F.least("_last", F.col("_first") + (COPIES_PER_CHUNK - 1)))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_fingerprint", "_first"
        )
    )
    return (
        counts_df.filter(~is_hot_key)
        .withColumn("_first", F.lit(1))
        .unionByName(chunks_df)
        .withColumn("_copy", F.explode(F.sequence("_first", "_last")))
        .withColumn("draw", F.xxhash64(F.lit(seed), "_fingerprint", "_copy"))
        .drop("_fingerprint", "_first", "_last", "_copy")
    )


def split_rows(
    df: DataFrame,
    fingerprint: Column,
    columns: Sequence[Column | str],
    settings: TrainingSettings = DEFAULTS,
) -> SplitRows:
    """Split labelled rows into a test set and training folds, selecting the label and ``columns``.

    Rows that differ in a selected column must also differ in ``fingerprint``. This makes the split
    independent of which columns are selected.
    """
    draws_df = materialize(
        with_random_draws(df, fingerprint, [*columns, LABEL], settings.seed)
    )
    distribution = Distribution(
        draws_df,
        {
            name: F.when(F.col(LABEL) == n, F.col("draw"))
            for n, name in enumerate(_CLASSES)
        },
    )
    quotas = SplitQuotas.of(tuple(map(distribution.size, _CLASSES)), settings)
    boundary_ranks = [
        [(name, rank) for rank in quotas.run_ends(n)] for n, name in enumerate(_CLASSES)
    ]
    cutoffs = distribution.values_at(chain(*boundary_ranks))

    def count_cutoffs_exceeded(label: int) -> Column:
        return sum(
            (
                (F.col("draw") > cutoffs[boundary]).cast("int")
                if boundary in cutoffs
                else F.lit(1)
            )
            for boundary in boundary_ranks[label]
        )

    fold = (
        F.when(F.col(LABEL) == 1, count_cutoffs_exceeded(1)).otherwise(
            count_cutoffs_exceeded(0)
        )
        - 1
    )
    assigned_df = draws_df.withColumns(
        {
            "split": F.when(fold < 0, "test").otherwise("train"),
            "fold": F.when(fold >= 0, fold),
        }
    )
    return SplitRows(assigned_df, quotas)
