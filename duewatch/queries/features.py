"""Feature engineering queries for each step from raw ledger and orders to the training matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions import features as row_features
from duewatch.operators import feature_table, profiles
from duewatch.operators.encoding import fit_vocabulary
from duewatch.operators.matching import ORDER_COLUMNS, join_orders
from duewatch.operators.products import class_migration, sku_classes
from duewatch.operators.sales import (
    sort_orders_by_date,
    label_sales,
    prepare_sale_orders,
)
from duewatch.operators.splitting import (
    SplitQuotas,
    balanced_weights,
    overdue_weights,
    sale_fingerprint,
    split_rows,
)
from duewatch.runtime import create_small_df
from duewatch.schemas import LABEL, ORDERS, PROFILE_MEASURES, require_columns
from duewatch.sources.tables import read_ledger, read_orders


def _read_sale_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_sale_orders(read_orders(spark, data_dir))


def _read_joined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_orders(
        labelled_sales(spark, data_dir), _read_sale_orders(spark, data_dir)
    )


def labelled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's valid sales, labelled overdue if over 60 days late or written off."""
    return label_sales(read_ledger(spark, data_dir))


def sale_orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and sort sale orders by date and ID, including delivered value and overdue flag."""
    orders = read_orders(spark, data_dir)
    require_columns((orders, ORDERS.requiring("order_date")))
    columns = ["order_date", *ORDER_COLUMNS, "is_overdue"]
    return sort_orders_by_date(prepare_sale_orders(orders).select(*columns)).select(
        "sort_rank", *columns
    )


def distributor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each distributor's payment delay, volatility and value over all its sale orders."""
    return profiles.distributor_profiles(_read_sale_orders(spark, data_dir))


def trailing_distributor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's profile over a trailing 90-day window for each order date."""
    return profiles.trailing_profiles(_read_sale_orders(spark, data_dir))


def point_in_time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its distributor's payment profile as of the sale date."""
    sale_columns = ["transaction_id", "order_id", "distributor_id", "date"]
    joined = _read_joined_sales(spark, data_dir).select(*sale_columns)
    return profiles.with_prior_profile(
        joined, _read_sale_orders(spark, data_dir)
    ).select(
        *sale_columns,
        "known_orders",
        "prior_avg_delay",
        "prior_overdue_rate",
        "prior_volatility",
    )


def join_sales_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to all matching orders, adding distributor, quantities, fulfilment and value."""
    return _read_joined_sales(spark, data_dir).select(
        "transaction_id",
        "date",
        "sku_id",
        "reference_id",
        "total_value",
        LABEL,
        *ORDER_COLUMNS,
    )


def sku_risk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's overdue rate and risk class (0 to 3)."""
    return sku_classes(
        labelled_sales(spark, data_dir), _read_sale_orders(spark, data_dir)
    )


def sku_class_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKU transitions between risk classes per quarter. Class -1 means no prior sales."""
    return class_migration(labelled_sales(spark, data_dir))


def margin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin, markup and discount features for each sale."""
    features = row_features.margin_features()
    sales = labelled_sales(spark, data_dir)
    return sales.withColumns(features).select("transaction_id", "sku_id", *features)


def delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery features for each sale, using defaults for missing orders or values."""
    features = row_features.delivery_features()
    joined = _read_joined_sales(spark, data_dir)
    return joined.withColumns(features).select("transaction_id", "order_id", *features)


def impute_distributor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to distributor profiles, impute nulls with exact medians and flag imputed rows."""
    sales = labelled_sales(spark, data_dir)
    orders = _read_sale_orders(spark, data_dir)
    fitted_profiles, medians = profiles.fit_profiles(sales, orders)
    has_nulls = F.greatest(*map(F.isnull, PROFILE_MEASURES))
    joined = profiles.join_profiled_orders(sales, orders, fitted_profiles).select(
        "transaction_id",
        "order_id",
        "distributor_id",
        *PROFILE_MEASURES,
        has_nulls.alias("imputed"),
    )
    return profiles.impute_profile_measures(joined, medians)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and sale count of each channel, region, category and transaction type."""
    return fit_vocabulary(labelled_sales(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled table of margin, delivery, distributor, SKU and categorical features."""
    ledger = read_ledger(spark, data_dir)
    orders = read_orders(spark, data_dir)
    return feature_table.build_feature_table(ledger, orders).rows


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label and an array of its 22 features in model input order."""
    features = F.array(*feature_table.feature_columns()).alias("features")
    df = build_feature_table(spark, data_dir)
    return df.select("transaction_id", "order_id", LABEL, features)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feature table's size and class balance."""
    ledger = read_ledger(spark, data_dir)
    orders = read_orders(spark, data_dir)
    return feature_table.summarise_dataset(ledger, orders)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a split and each training row a fold, matching the training pipeline."""
    features = row_features.margin_features() | row_features.delivery_features()
    df = _read_joined_sales(spark, data_dir).withColumns(features)
    return split_rows(df, sale_fingerprint(), ["transaction_id", "order_id"]).rows.drop(
        "draw"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to a deterministic 80/20 train/test split with exact stratification by label."""
    return stratified_folds(spark, data_dir).drop("fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's training row count and its weight in each boosted model."""
    summary = dataset_summary(spark, data_dir).first()
    quotas = SplitQuotas.of(
        (summary.row_count - summary.overdue_count, summary.overdue_count)
    )
    train_counts = quotas.training()
    weight_rows = zip(
        (0, 1),
        train_counts,
        overdue_weights(train_counts),
        balanced_weights(train_counts),
    )
    return create_small_df(
        spark,
        list(weight_rows),
        f"{LABEL} int, train_rows bigint, subsampled_weight double, balanced_weight double",
    ).filter(F.col("train_rows") > 0)
