"""Production model monitoring: compare scores of open sales with the outcomes reported later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.evaluation.ranking import metrics_from_counts, count_labels_by_score
from duewatch.operators.portfolio import riskiest_rows
from duewatch.runtime import materialize
from duewatch.schemas import LABEL
from duewatch.settings import PAID

ALL_BANDS = "All"


def outcomes_by_band(open_sales: DataFrame, status_reports: DataFrame) -> DataFrame:
    """Summarize the payment outcomes of scored sales, per risk band and overall.

    ``status_reports`` holds the latest ``payment_status`` and label per ``transaction_id``. A sale
    is resolved once it is overdue or paid. Sales are deduplicated, keeping the highest score.
    """
    is_resolved = (F.col(LABEL) == 1) | (F.col("payment_status") == PAID)
    outcomes = status_reports.filter(is_resolved).select("transaction_id", LABEL)
    sales = (
        riskiest_rows(open_sales)
        .filter(F.isnotnull("risk_score"))
        .join(outcomes, "transaction_id", "left")
        .withColumn("risk_band", F.explode(F.array("risk_band", F.lit(ALL_BANDS))))
        .withColumnRenamed("risk_score", "score")
    )
    score_counts = materialize(
        count_labels_by_score(sales, ["risk_band"], F.count("*").alias("sales"))
    )
    resolved_count = F.col("positives") + F.col("negatives")
    totals = score_counts.groupBy("risk_band").agg(
        F.sum("sales").alias("open_sales"),
        F.sum(resolved_count).alias("resolved_sales"),
        F.sum("positives").alias("actual_overdue"),
        F.try_divide(F.sum("positives"), F.sum(resolved_count)).alias("overdue_rate"),
        F.try_divide(
            F.sum(resolved_count * F.col("score")), F.sum(resolved_count)
        ).alias("avg_score"),
    )
    metrics = metrics_from_counts(
        score_counts.filter(resolved_count > 0), ["risk_band"]
    )
    return totals.join(metrics.select("risk_band", "roc_auc"), "risk_band", "left")
