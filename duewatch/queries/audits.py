"""Data quality audits and drift monitoring for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.operators import audits, monitoring
from duewatch.operators.feature_table import fit_and_enrich_sales, prepare_inputs
from duewatch.operators.portfolio import segment_cube
from duewatch.operators.products import class_leakage
from duewatch.operators.profiles import distributor_profiles, join_profiled_orders
from duewatch.operators.sales import label_sales, prepare_sale_orders
from duewatch.runtime import materialize
from duewatch.schemas import PROFILE_MEASURES
from duewatch.sources.tables import read_ledger, read_orders, read_table

# The expected primary key of each input table.
_INPUT_KEYS = {"financial_tracking": "transaction_id", "sales_transactions": "order_id"}


def _with_table_name(audit_df: DataFrame, table_name: str) -> DataFrame:
    return audit_df.select(F.lit(table_name).alias("table_name"), "*")


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in every ledger and order column."""
    ledger_audit_df, orders_audit_df = (
        _with_table_name(
            audits.profile_missing_values(read_table(spark, data_dir, name)), name
        )
        for name in _INPUT_KEYS
    )
    return ledger_audit_df.unionByName(orders_audit_df)


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction and order ids. A version count of 1 indicates exact duplicates."""
    ledger_audit_df, orders_audit_df = (
        _with_table_name(
            audits.find_duplicate_ids(read_table(spark, data_dir, name), key), name
        )
        for name, key in _INPUT_KEYS.items()
    )
    return ledger_audit_df.unionByName(orders_audit_df)


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly sales matching zero, one or multiple orders, and the resulting joined rows."""
    sales = label_sales(read_ledger(spark, data_dir))
    return audits.join_coverage(sales, read_orders(spark, data_dir))


def label_cutoff_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the overdue label changes with a cutoff of 30, 45, 60, 75 or 90 days."""
    return audits.cutoff_sensitivity(label_sales(read_ledger(spark, data_dir)))


def label_basis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed labels and those based on open, missing or anomalous records, by month."""
    return audits.label_basis(label_sales(read_ledger(spark, data_dir)))


def product_class_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage in product classes.

    Compares how well they separate overdue sales with and without each sale's own outcome.
    """
    sales, orders = prepare_inputs(
        read_ledger(spark, data_dir), read_orders(spark, data_dir)
    )
    return class_leakage(sales, orders)


def supplied_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find margin features of new transactions that are inconsistent with their amounts."""
    return audits.find_inconsistent_features(
        read_table(spark, data_dir, "new_transactions")
    )


def overdue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overdue rates and amounts by channel, region and category, with all subtotals."""
    return segment_cube(label_sales(read_ledger(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training data and new transactions for each of the 22 features."""
    sales, orders = prepare_inputs(
        read_ledger(spark, data_dir), read_orders(spark, data_dir)
    )
    _, baseline_df = fit_and_enrich_sales(sales, orders)
    return monitoring.population_stability(
        baseline_df, read_table(spark, data_dir, "new_transactions")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and tail quantiles of amounts and distributor metrics, before imputation."""
    sales, orders = prepare_inputs(
        read_ledger(spark, data_dir), read_orders(spark, data_dir)
    )
    joined_df = join_profiled_orders(
        sales, orders, materialize(distributor_profiles(orders))
    )
    feature_names = ["total_value", "transaction_value", *PROFILE_MEASURES]
    return monitoring.approximate_quantiles(joined_df, feature_names)


def approx_late_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and late-paying distributors, per month and overall."""
    return monitoring.late_distributors_by_month(
        prepare_sale_orders(read_orders(spark, data_dir))
    )
