"""The labelled feature table and the fitted state used to build it.

Fit and transform are separate steps, so that new or later sales can be enriched using only earlier
data. :func:`build_feature_table` runs both on the same rows. Each sale's label then leaks into its
product's class, which makes test metrics on that table optimistic.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import column, to_model_input, zero_if_null
from duewatch.functions.features import delivery_features, margin_features
from duewatch.operators.encoding import fit_vocabulary, with_codes
from duewatch.operators.matching import (
    ORDER_COLUMNS,
    OrderMatcher,
    find_duplicate_order_ids,
    with_match_count,
)
from duewatch.operators.products import sku_classes
from duewatch.operators.profiles import (
    impute_profile_measures,
    join_profiled_orders,
    fit_profiles,
)
from duewatch.operators.sales import label_sales, prepare_sale_orders
from duewatch.runtime import run_concurrently, materialize, create_small_df
from duewatch.schemas import (
    ENCODED_COLUMNS,
    FEATURES,
    LABEL,
    LEDGER,
    ORDERS,
    PROFILE_MEASURES,
    forbid_columns,
    require_columns,
)
from duewatch.sources.sinks import write_tables

# Columns added by enrichment, and all columns that the feature table adds to the ledger, in order.
_ENRICHMENT_COLUMNS = (
    *ORDER_COLUMNS,
    *PROFILE_MEASURES,
    "vendor_class",
    "margin_pct",
    "price_to_cost_ratio",
    "is_negative_margin",
    "discount_x_margin",
    "qty_gap",
)
DERIVED_COLUMNS = (LABEL, *_ENRICHMENT_COLUMNS, *ENCODED_COLUMNS.values())


@dataclass(frozen=True)
class PaymentHistory:
    """Distributor profiles, imputation medians and product classes fitted on historical sales."""

    profiles: DataFrame
    medians: Mapping[str, float]
    sku_classes: DataFrame

    @classmethod
    def learn(
        cls,
        sales: DataFrame,
        orders: DataFrame,
        profile_orders: DataFrame | None = None,
    ) -> PaymentHistory:
        """Fit on labelled sales and their sale orders.

        Profiles are computed from ``profile_orders`` if given, e.g. orders before a cutoff date.
        """
        (profiles, medians), classes = run_concurrently(
            sales.sparkSession,
            lambda: fit_profiles(sales, orders, profile_orders),
            lambda: materialize(sku_classes(sales, orders)),
        )
        return cls(profiles, medians, classes)

    def save(self, path: str) -> None:
        """Write the fitted state as three tables under ``path``."""
        medians = create_small_df(
            self.profiles.sparkSession,
            [(name, self.medians.get(name)) for name in PROFILE_MEASURES],
            "measure string, median double",
        )
        write_tables(
            path, profiles=self.profiles, medians=medians, sku_classes=self.sku_classes
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PaymentHistory:
        """Load the state written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/profiles"),
            dict(spark.read.parquet(f"{path}/medians").dropna().collect()),
            spark.read.parquet(f"{path}/sku_classes"),
        )


@dataclass(frozen=True)
class FeatureTable:
    """Feature rows, with the vocabulary and payment history used to build them."""

    rows: DataFrame
    vocabulary: DataFrame
    history: PaymentHistory


def prepare_inputs(ledger: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate both input schemas up front, then return labelled sales and sale orders."""
    require_columns((ledger, LEDGER.requiring("category")), (orders, ORDERS))
    forbid_columns(ledger, LEDGER, DERIVED_COLUMNS)
    return label_sales(ledger), prepare_sale_orders(orders)


def enrich_sales(
    sales: DataFrame,
    orders: DataFrame,
    history: PaymentHistory,
    matcher: OrderMatcher | None = None,
) -> DataFrame:
    """Join sales to their orders and compute all 22 fields, leaving categorical ones unencoded."""
    matcher = matcher or OrderMatcher.measure(sales, orders)
    risky_products = history.sku_classes.filter(F.col("vendor_class") > 0)
    classified_sales = sales.join(
        risky_products.select("sku_id", "vendor_class"), "sku_id", "left"
    )
    joined = join_profiled_orders(classified_sales, orders, history.profiles, matcher)
    return (
        impute_profile_measures(joined, history.medians)
        .withColumn("vendor_class", zero_if_null("vendor_class"))
        .withColumns(margin_features() | delivery_features())
        .select(*map(column, sales.columns), *_ENRICHMENT_COLUMNS)
    )


def fit_and_enrich_sales(
    sales: DataFrame, orders: DataFrame
) -> tuple[PaymentHistory, DataFrame]:
    """Return the payment history fitted on ``sales`` and the same sales enriched with it."""
    history, matcher = run_concurrently(
        sales.sparkSession,
        lambda: PaymentHistory.learn(sales, orders),
        lambda: OrderMatcher.measure(sales, orders),
    )
    return history, enrich_sales(sales, orders, history, matcher)


def build_feature_table(ledger: DataFrame, orders: DataFrame) -> FeatureTable:
    """Transform the raw ledger and orders into the ledger's sales plus :data:`DERIVED_COLUMNS`."""
    sales, orders = prepare_inputs(ledger, orders)
    (history, enriched), vocabulary = run_concurrently(
        ledger.sparkSession,
        lambda: fit_and_enrich_sales(sales, orders),
        lambda: materialize(fit_vocabulary(sales)),
    )
    return FeatureTable(with_codes(enriched, vocabulary), vocabulary, history)


def feature_columns() -> list[Column]:
    """Return the 22 feature columns in model input order, filling missing values with 0."""
    return [to_model_input(F.col(name)).alias(name) for name in FEATURES]


def summarise_dataset(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the feature table's shape and overdue rate without building it."""
    sales_with_counts = with_match_count(
        label_sales(ledger), find_duplicate_order_ids(prepare_sale_orders(orders))
    )
    row_count = F.sum("joined_rows")
    overdue_count = F.sum(F.col("joined_rows") * F.col(LABEL))
    return sales_with_counts.agg(
        zero_if_null(row_count).alias("row_count"),
        F.lit(len(ledger.columns) + len(DERIVED_COLUMNS)).alias("column_count"),
        zero_if_null(overdue_count).alias("overdue_count"),
        F.try_divide(100.0 * overdue_count, row_count).alias("overdue_pct"),
    )
