"""Join sales to orders on ``reference_id`` = ``order_id``.

The join is null-safe, and duplicate keys on either side fan out. Jobs that only need row counts
use :func:`with_match_count` or :func:`sales_per_distributor`, which avoid the fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import column, zero_if_null
from duewatch.runtime import Store, materialize

# Order columns that the join adds to each sale.
ORDER_COLUMNS = (
    "order_id",
    "distributor_id",
    "qty_ordered",
    "qty_delivered",
    "fulfillment_rate_pct",
    "is_partial_delivery",
    "transaction_value",
)

# A key is skewed if its orders exceed one salt bucket. At the bucket limit, buckets grow instead.
ROWS_PER_SALT = 100
MAX_SALT_BUCKETS = 20_000
PAIRS_PER_TASK = 2_000_000
_SALE_SALT_COLUMNS = ("transaction_id", "date", "sku_id")


def order_join_condition(order_id_col: str = "order_id") -> Column:
    """Return the null-safe join condition between ``reference_id`` and ``order_id_col``."""
    return F.col("reference_id").eqNullSafe(F.col(order_id_col))


def null_safe_join_condition(left_key: str, right_key: str) -> Column:
    """Return a null-safe condition for a join followed by another operation on the same key.

    By default, adaptive query execution (AQE) does not split a skewed partition if the next
    operation could reuse the join's partitioning. Wrapping the keys in arrays prevents that reuse.
    """
    return F.array(left_key) == F.array(right_key)


def join_orders(
    sales: DataFrame, orders: DataFrame, rows_per_lane: int = ROWS_PER_SALT
) -> DataFrame:
    """Left join sales to all their matching orders, adding :data:`ORDER_COLUMNS`."""
    return OrderMatcher.measure(sales, orders, rows_per_lane).join(
        sales, orders.select(*ORDER_COLUMNS)
    )


@dataclass(frozen=True)
class OrderMatcher:
    """A left join of sales to orders that salts skewed order ids.

    AQE handles skew on the sales side. It cannot split the right side of a left join or predict
    fan-out, so skewed order ids are joined separately: each row is assigned one salt bucket on its
    own side and replicated across all buckets of the other, so a matching pair shares exactly one
    salted key. ``lanes`` holds the bucket counts for each skewed key.
    """

    lanes: DataFrame | None = None
    tasks: int = 0

    @classmethod
    def measure(
        cls,
        sales: DataFrame,
        orders: DataFrame,
        rows_per_lane: int = ROWS_PER_SALT,
        store: Store = materialize,
    ) -> OrderMatcher:
        """Detect skewed keys and compute how many salt buckets and tasks their join needs."""
        skewed_keys = find_duplicate_order_ids(orders, above=rows_per_lane).toDF(
            "_crowded_id", "_orders"
        )
        if skewed_keys.isEmpty():
            return cls()
        skewed_keys = store(skewed_keys)
        sale_counts = (
            sales.join(skewed_keys, order_join_condition("_crowded_id"))
            .groupBy("reference_id")
            .count()
        )
        key_counts = skewed_keys.join(
            sale_counts, order_join_condition("_crowded_id"), "left"
        )
        bucket_count_exprs = [
            F.least(
                F.ceil(zero_if_null(count_col) / rows_per_lane), F.lit(MAX_SALT_BUCKETS)
            ).alias(name)
            for count_col, name in (
                ("count", "_sale_lanes"),
                ("_orders", "_order_lanes"),
            )
        ]
        bucket_counts = store(key_counts.select("_crowded_id", *bucket_count_exprs))
        (num_salted_keys,) = bucket_counts.agg(
            F.sum(F.col("_sale_lanes") * F.col("_order_lanes"))
        ).first()
        parallelism = sales.sparkSession.sparkContext.defaultParallelism
        return cls(
            bucket_counts,
            max(parallelism, num_salted_keys * rows_per_lane**2 // PAIRS_PER_TASK),
        )

    def join(self, sales: DataFrame, orders: DataFrame) -> DataFrame:
        """Join the sales and orders passed to :meth:`measure`. Their columns may have changed."""
        if self.lanes is None:
            return sales.join(orders, order_join_condition(), "left")
        unskewed_sales = sales.join(
            self.lanes,
            null_safe_join_condition("reference_id", "_crowded_id"),
            "left_anti",
        )
        unskewed_orders = orders.join(
            self.lanes, null_safe_join_condition("order_id", "_crowded_id"), "left_anti"
        )
        salted_join = self._in_cells(
            sales, "reference_id", _SALE_SALT_COLUMNS, "_sale", "_order"
        ).join(
            self._in_cells(orders, "order_id", ORDER_COLUMNS, "_order", "_sale"),
            "_cell",
        )
        return unskewed_sales.join(
            unskewed_orders, order_join_condition(), "left"
        ).union(salted_join.drop("_cell"))

    def _in_cells(
        self,
        df: DataFrame,
        join_key: str,
        salt_cols: Sequence[str],
        side: str,
        other_side: str,
    ) -> DataFrame:
        """Replicate skewed rows across the other side's buckets, adding the salted key ``_cell``.

        The salt includes the source partition id, so that exact duplicates are spread out too.
        Unlike a random salt, it is deterministic across task retries.
        """
        other_buckets = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_lanes") - 1)
        )
        return (
            df.withColumn("_salt", F.xxhash64(*salt_cols, F.spark_partition_id()))
            .join(
                self.lanes.filter(F.col("_sale_lanes") > 0),
                null_safe_join_condition(join_key, "_crowded_id"),
            )
            .withColumn(f"{side}_lane", F.pmod("_salt", f"{side}_lanes"))
            .withColumn(f"{other_side}_lane", other_buckets)
            .withColumn("_cell", F.struct("_crowded_id", "_sale_lane", "_order_lane"))
            .select(*map(column, df.columns), "_cell")
            .repartition(self.tasks, "_cell")
        )


def find_duplicate_order_ids(orders: DataFrame, above: int = 1) -> DataFrame:
    """Return each ``order_id``, including null, with more than ``above`` rows, and its count."""
    counts = orders.groupBy("order_id").agg(F.count("*").alias("orders"))
    return counts.filter(F.col("orders") > above)


def with_match_count(sales: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Add ``joined_rows``, the number of rows each sale produces in :func:`join_orders`.

    The count is 1 except for keys from :func:`find_duplicate_order_ids`, so only those are read.
    """
    duplicate_counts = duplicate_ids.select(
        F.col("order_id").alias("_repeated_id"), F.col("orders").alias("_repeats")
    )
    return (
        sales.join(duplicate_counts, order_join_condition("_repeated_id"), "left")
        .withColumn("joined_rows", F.coalesce("_repeats", F.lit(1)))
        .drop("_repeated_id", "_repeats")
    )


def sales_per_distributor(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the ``joined_rows`` that :func:`join_orders` would produce per ``distributor_id``."""
    sale_counts = sales.groupBy("reference_id").agg(F.count("*").alias("sales"))
    return (
        orders.filter(F.col("distributor_id").isNotNull())
        .select("order_id", "distributor_id")
        .join(sale_counts, order_join_condition())
        .groupBy("distributor_id")
        .agg(F.sum("sales").alias("joined_rows"))
    )
