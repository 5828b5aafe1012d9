"""Product risk classes based on each product's overdue rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.payment import sku_class
from duewatch.operators.matching import find_duplicate_order_ids, with_match_count
from duewatch.schemas import LABEL

NO_PRIOR_CLASS = -1


def sku_classes(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each product's overdue rate and class. A sale counts once per matching order."""
    return classify_skus(sku_counts(sales, find_duplicate_order_ids(orders)))


def sku_counts(sales: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return each sale's contribution to its product's ``row_count`` and ``overdue_count``."""
    sales_with_counts = with_match_count(
        sales.filter(F.col("sku_id").isNotNull()), duplicate_ids
    )
    return sales_with_counts.select(
        "sku_id",
        F.col("joined_rows").alias("row_count"),
        (F.col("joined_rows") * F.col(LABEL)).alias("overdue_count"),
    )


def classify_skus(counts: DataFrame) -> DataFrame:
    """Aggregate :func:`sku_counts`, or earlier results of this function, and classify products."""
    return (
        counts.groupBy("sku_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("overdue_count").alias("overdue_count"),
        )
        .withColumn("sku_overdue_rate", F.col("overdue_count") / F.col("row_count"))
        .withColumn("vendor_class", sku_class(F.col("sku_overdue_rate")))
    )


def class_leakage(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare overdue rates of in-sample ('all_sales') and leave-one-out ('other_sales') classes.

    Training uses in-sample classes, which leak each sale's own label. Leave-one-out classes show
    the real predictive power for a new sale. A product without other sales has class 0.
    """
    counts = sku_counts(sales, find_duplicate_order_ids(orders))
    grouped_counts = counts.groupBy(*counts.columns).agg(F.count("*").alias("sales"))
    row_count = F.col("row_count")
    overdue_count = F.col("overdue_count")
    sku_window = Window.partitionBy("sku_id")
    total_rows, total_overdue = (
        F.sum(n * F.col("sales")).over(sku_window) for n in (row_count, overdue_count)
    )
    classes = {
        "all_sales": sku_class(total_overdue / total_rows),
        "other_sales": sku_class(
            F.try_divide(total_overdue - overdue_count, total_rows - row_count)
        ),
    }
    return (
        grouped_counts.withColumns(classes)
        .unpivot(grouped_counts.columns, list(classes), "classed_on", "vendor_class")
        .groupBy("classed_on", "vendor_class")
        .agg(
            F.sum(row_count * F.col("sales")).alias("row_count"),
            F.sum(overdue_count * F.col("sales")).alias("overdue_count"),
        )
        .withColumn("overdue_rate", overdue_count / row_count)
    )


def class_migration(sales: DataFrame) -> DataFrame:
    """Count product class transitions between consecutive calendar quarters."""
    quarterly = (
        sales.dropna(subset=["sku_id", "date"])
        .groupBy("sku_id", F.trunc("date", "quarter").alias("quarter_start"))
        .agg(sku_class(F.avg(LABEL)).alias("to_class"))
    )
    sku_window = Window.partitionBy("sku_id").orderBy("quarter_start")
    is_consecutive = F.add_months(F.lag("quarter_start").over(sku_window), 3) == F.col(
        "quarter_start"
    )
    from_class = F.when(is_consecutive, F.lag("to_class").over(sku_window)).otherwise(
        NO_PRIOR_CLASS
    )
    return (
        quarterly.withColumn("from_class", from_class)
        .groupBy("quarter_start", "from_class", "to_class")
        .agg(F.count("*").alias("sku_count"))
    )
