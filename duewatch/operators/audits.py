"""Data quality checks for missing, duplicate, unmatched and inconsistent raw input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import (
    column,
    flag,
    replace_nan_with_null,
    zero_if_null,
)
from duewatch.functions.features import margin_features
from duewatch.functions.payment import has_sale_type, is_late, overdue_flag
from duewatch.operators.matching import order_join_condition, null_safe_join_condition
from duewatch.runtime import create_single_column_df, materialize
from duewatch.schemas import LABEL
from duewatch.settings import PAID, PENDING, WRITTEN_OFF

# Supplied features that can be recomputed from other fields, and their rounding tolerance.
_CHECKABLE_FEATURES = ("margin_pct", "is_negative_margin", "discount_x_margin")
_SUPPLIED_TOLERANCE = 0.001


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return exact row, null, NaN, blank string and distinct value counts for each column.

    Distinct counts exclude null and NaN. The data is unpivoted into one value column per data
    type, so all columns share one narrow shuffle.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes} | {"double", "string"})
    value_cols = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}
    null_cols = {
        dtype: F.lit(None).cast(dtype).alias(name) for dtype, name in value_cols.items()
    }

    def to_struct(name: str, dtype: str) -> Column:
        dtype = "double" if dtype == "float" else dtype
        fields = null_cols | {dtype: column(name).cast(dtype).alias(value_cols[dtype])}
        return F.struct(F.lit(name).alias("column_name"), *fields.values())

    unpivoted = df.select(
        F.inline(F.array(*[to_struct(name, dtype) for name, dtype in df.dtypes]))
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("rows"))
    all_columns = create_single_column_df(df.sparkSession, "column_name", df.columns)

    def count_where(condition: Column) -> Column:
        return F.sum(F.col("rows") * flag(condition))

    is_null = sum(flag(F.isnotnull(name)) for name in value_cols.values()) == 0
    is_nan = F.isnan(value_cols["double"])
    return (
        value_counts.unionByName(
            all_columns.withColumn("rows", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_where(is_null).alias("null_count"),
            count_where(is_nan).alias("nan_count"),
            count_where(F.trim(value_cols["string"]) == "").alias("blank_count"),
            F.count_if(~is_null & ~is_nan).alias("distinct_count"),
        )
    )


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate non-null id with its row count and number of distinct versions.

    Duplicates are detected from the key column alone. Full rows are compared only for those ids.
    """
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("_copies"))
    )
    duplicate_ids = materialize(
        counts.filter(F.col("_copies") > 1).select(F.col(key).alias("_id"))
    )
    return (
        replace_nan_with_null(
            df.join(duplicate_ids, null_safe_join_condition(key, "_id"), "left_semi")
        )
        .groupBy(*map(column, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(key).alias("repeated_id"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
    )


def join_coverage(sales: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Count sales and joined rows by month and outcome of the sales-to-orders join.

    ``raw_orders`` is unfiltered, to distinguish references to returns from dangling references.
    """
    match_counts = raw_orders.groupBy("order_id").agg(
        F.count_if(has_sale_type()).alias("matches"),
        F.count_if(has_sale_type() & F.col("distributor_id").isNotNull()).alias(
            "with_distributor"
        ),
    )
    outcome = (
        F.when(F.col("reference_id").isNull(), "no_reference")
        .when(F.col("matches") > 1, "many_orders")
        .when(F.col("matches") == 1, "one_order")
        .when(F.col("matches") == 0, "not_a_sale")
        .otherwise("no_order")
    )
    joined_rows = F.greatest("matches", F.lit(1))
    return (
        sales.select("date", "reference_id")
        .join(match_counts, order_join_condition(), "left")
        .groupBy(F.trunc("date", "month").alias("sale_month"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("sale_count"),
            F.sum(joined_rows).alias("joined_rows"),
            F.sum(joined_rows - zero_if_null("with_distributor")).alias(
                "rows_without_distributor"
            ),
        )
    )


def cutoff_sensitivity(
    sales: DataFrame, cutoffs: Sequence[int] = (30, 45, 60, 75, 90)
) -> DataFrame:
    """Return the count, rate and value of overdue sales for each cutoff in days."""

    def cutoff_metrics(cutoff: int) -> Column:
        overdue = overdue_flag(cutoff)
        return F.struct(
            F.lit(cutoff).alias("cutoff_days"),
            F.count("*").alias("sale_count"),
            zero_if_null(F.sum(overdue)).alias("overdue_count"),
            zero_if_null(F.sum(overdue - flag(is_late(cutoff)))).alias(
                "written_off_only"
            ),
            F.avg(overdue).alias("overdue_rate"),
            zero_if_null(F.sum(F.when(overdue == 1, F.col("total_value")))).alias(
                "overdue_value"
            ),
        )

    return sales.agg(F.array(*map(cutoff_metrics, cutoffs)).alias("figures")).select(
        F.inline("figures")
    )


def label_basis(sales: DataFrame) -> DataFrame:
    """Count sales by month and label reason. Of the on-time labels, only 'paid_in_time' is certain."""
    status_counts = sales.groupBy(
        F.trunc("date", "month").alias("sale_month"),
        "payment_status",
        is_late().alias("is_late"),
        LABEL,
    ).count()
    status = F.col("payment_status")
    normalized_status = F.upper(F.regexp_replace(F.trim(status), "[ -]+", "_"))
    basis = (
        F.when(F.col("is_late"), "late")
        .when(status == WRITTEN_OFF, "written_off")
        .when(normalized_status == WRITTEN_OFF, "misspelt_write_off")
        .when(normalized_status == PENDING, "still_open")
        .when(F.isnull("is_late"), "no_days")
        .when(normalized_status == PAID, "paid_in_time")
        .otherwise("unknown_status")
    )
    monthly_total = F.sum("sale_count").over(Window.partitionBy("sale_month"))
    return (
        status_counts.groupBy("sale_month", basis.alias("basis"), LABEL)
        .agg(F.sum("count").alias("sale_count"))
        .withColumn("share_of_month", F.col("sale_count") / monthly_total)
    )


def find_inconsistent_features(transactions: DataFrame) -> DataFrame:
    """Return one row per caller-supplied margin feature that differs from its recomputed value."""
    expected = margin_features()
    comparisons = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).cast("double").alias("supplied"),
            expected[name].cast("double").alias("expected"),
        )
        for name in _CHECKABLE_FEATURES
    ]
    return (
        replace_nan_with_null(transactions)
        .dropna(subset=["gross_margin", "total_value"])
        .select("transaction_id", F.inline(F.array(*comparisons)))
        .filter(F.abs(F.col("supplied") - F.col("expected")) > _SUPPLIED_TOLERANCE)
    )
