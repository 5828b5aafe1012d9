"""Distributor payment profiles: delay, volatility and order value.

All functions expect orders from :func:`duewatch.operators.sales.prepare_sale_orders`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import zero_if_null, safe_divide
from duewatch.operators.matching import (
    ORDER_COLUMNS,
    OrderMatcher,
    sales_per_distributor,
)
from duewatch.operators.quantiles import exact_medians
from duewatch.runtime import materialize
from duewatch.schemas import PROFILE_MEASURES

# Aggregates that can be merged across sets of orders by summing.
_ADDITIVE_COLUMNS = (
    "orders",
    "late_orders",
    "ids",
    "delays",
    "delay_sum",
    "values",
    "value_sum",
)

# Exceeds the span between any two dates, so an order with this delay never enters a prior profile.
_MAX_DELAY_DAYS = 4_000_000.0


def distributor_profiles(orders: DataFrame) -> DataFrame:
    """Compute the five profile measures per distributor over all its batch or streaming orders."""
    return payment_totals(orders).select("distributor_id", *profile_measures())


def payment_totals(orders: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute the mergeable per-distributor aggregates from which profiles are derived.

    ``delay_scatter`` is the sum of squared deviations from the mean delay. Unlike a plain sum of
    squares, it is numerically stable when delays are large and close together.
    """
    delay_count = F.count("days_to_payment")
    return (
        orders.filter(F.col("distributor_id").isNotNull())
        .groupBy("distributor_id", *extra_keys)
        .agg(
            F.count("*").alias("orders"),
            F.sum("is_overdue").alias("late_orders"),
            F.count("order_id").alias("ids"),
            delay_count.alias("delays"),
            zero_if_null(F.sum("days_to_payment")).alias("delay_sum"),
            F.count("transaction_value").alias("values"),
            zero_if_null(F.sum("transaction_value")).alias("value_sum"),
            zero_if_null(F.var_pop("days_to_payment") * delay_count).alias(
                "delay_scatter"
            ),
        )
    )


def profile_measures() -> list[Column]:
    """Return expressions that derive the five profile measures from :func:`payment_totals`.

    Orders with null ``days_to_payment`` are excluded from the mean delay and volatility, but count
    as on time.
    """
    variance = F.when(
        F.col("delays") > 1, F.col("delay_scatter") / (F.col("delays") - 1)
    )
    return [
        F.try_divide("delay_sum", "delays").alias("rolling_avg_delay"),
        F.try_divide("late_orders", "orders").alias("rolling_overdue_rate"),
        zero_if_null(F.sqrt(variance)).alias("payment_volatility"),
        F.col("ids").alias("dist_txn_count"),
        F.try_divide("value_sum", "values").alias("dist_avg_value"),
    ]


def _between_group_scatter(
    count_a: Column, sum_a: Column, count_b: Column, sum_b: Column
) -> Column:
    """Return the between-group sum of squares of two groups (Chan, Golub and LeVeque, 1979)."""
    delta = F.try_divide(sum_a, count_a) - F.try_divide(sum_b, count_b)
    return safe_divide(delta * delta * count_a * count_b, count_a + count_b)


def merge_stored_totals(new_totals: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Merge each row of ``new_totals`` with the same distributor's ``stored_totals`` row, if any.

    Additional columns are treated as counters and summed too.
    """
    total_cols = [name for name in new_totals.columns if name != "distributor_id"]
    previous = {name: zero_if_null(f"_stored.{name}") for name in total_cols}
    merged = {name: F.col(name) + previous[name] for name in total_cols}
    merged["delay_scatter"] += _between_group_scatter(
        F.col("delays"), F.col("delay_sum"), previous["delays"], previous["delay_sum"]
    )
    stored_structs = stored_totals.select(
        "distributor_id", F.struct(*total_cols).alias("_stored")
    )
    return (
        new_totals.join(stored_structs, "distributor_id", "left")
        .withColumns(merged)
        .drop("_stored")
    )


def join_profiled_orders(
    sales: DataFrame,
    orders: DataFrame,
    profiles: DataFrame,
    matcher: OrderMatcher | None = None,
) -> DataFrame:
    """Join sales to orders and distributor profiles. Unknown distributors get null measures.

    Profiles are joined to the orders first, which avoids one shuffle of the wider ledger. Pass
    stored or materialized profiles: AQE cannot split a skewed distributor's partition in a join
    that directly follows an aggregation on the same key.
    """
    profiled_orders = orders.select(*ORDER_COLUMNS).join(
        profiles, "distributor_id", "left"
    )
    return (matcher or OrderMatcher.measure(sales, orders)).join(sales, profiled_orders)


def fit_profiles(
    sales: DataFrame, orders: DataFrame, profile_orders: DataFrame | None = None
) -> tuple[DataFrame, dict[str, float]]:
    """Return materialized profiles of ``profile_orders`` (default: all) and each measure's median.

    Medians are exact and computed over the sales joined to ``orders``, so distributors with more
    sales have more weight. A measure that is null for every sale is omitted.
    """
    profiles = distributor_profiles(
        orders if profile_orders is None else profile_orders
    )
    weights = sales_per_distributor(sales, orders)
    weighted = materialize(profiles.join(weights, "distributor_id", "left"))
    measures = {name: F.col(name).cast("double") for name in PROFILE_MEASURES}
    return weighted.drop("joined_rows"), exact_medians(
        weighted, measures, F.col("joined_rows")
    )


def impute_profile_measures(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Cast all five measures to double and impute nulls with their medians."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("double"), F.lit(medians.get(name)))
            for name in PROFILE_MEASURES
        }
    )


def trailing_profiles(orders: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute a profile over the trailing ``window_days`` for each distributor and order date.

    The window runs over daily totals, so its size is bounded by the number of days rather than
    by a distributor's order volume.
    """
    daily_totals = payment_totals(
        orders.filter(F.col("order_date").isNotNull()), "order_date"
    )
    trailing_window = (
        Window.partitionBy("distributor_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    trailing_totals = daily_totals.select(
        "distributor_id",
        "order_date",
        F.collect_list(F.struct("delays", "delay_sum"))
        .over(trailing_window)
        .alias("each_day"),
        *[
            F.sum(name).over(trailing_window).alias(name)
            for name in (*_ADDITIVE_COLUMNS, "delay_scatter")
        ],
    )
    mean_delay = safe_divide("delay_sum", "delays")

    def add_daily_scatter(acc: Column, day: Column) -> Column:
        return acc + day.delays * F.pow(
            safe_divide(day.delay_sum, day.delays) - mean_delay, 2
        )

    return trailing_totals.withColumn(
        "delay_scatter", F.aggregate("each_day", "delay_scatter", add_daily_scatter)
    ).select("distributor_id", "order_date", *profile_measures())


def with_prior_profile(joined_sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the distributor's point-in-time profile as of each joined sale's ``date``.

    An order becomes available on the first day after both its order date and its payment. To avoid
    a range join between sales and earlier orders, sale dates are unioned into a timeline of daily
    totals, and the running totals are taken at those rows.
    """
    joined_sales = materialize(joined_sales)
    dated_orders = orders.dropna(subset=["order_date", "days_to_payment"])
    lag_days = (
        F.floor(
            F.least(F.greatest("days_to_payment", F.lit(0.0)), F.lit(_MAX_DELAY_DAYS))
        )
        + 1
    )
    daily_totals = payment_totals(
        dated_orders, (F.unix_date("order_date") + lag_days).alias("day")
    )
    sale_dates = joined_sales.select("distributor_id", "date").dropna().distinct()
    timeline = daily_totals.unionByName(
        sale_dates.withColumn("day", F.unix_date("date")), allowMissingColumns=True
    )

    distributor_window = Window.partitionBy("distributor_id").orderBy(
        "day", F.asc_nulls_first("date")
    )
    preceding_window = distributor_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = distributor_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scatter_increment = F.col("delay_scatter") + _between_group_scatter(
        F.col("delays"),
        F.col("delay_sum"),
        F.sum("delays").over(preceding_window),
        F.sum("delay_sum").over(preceding_window),
    )
    prior_profiles = (
        timeline.withColumn("delay_scatter", scatter_increment)
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in (*_ADDITIVE_COLUMNS, "delay_scatter")
            }
        )
        .filter(F.col("date").isNotNull())
        .select("distributor_id", "date", "orders", *profile_measures())
        .select(
            "distributor_id",
            "date",
            F.col("orders").alias("known_orders"),
            F.col("rolling_avg_delay").alias("prior_avg_delay"),
            F.col("rolling_overdue_rate").alias("prior_overdue_rate"),
            F.col("payment_volatility").alias("prior_volatility"),
        )
    )
    return joined_sales.join(prior_profiles, ["distributor_id", "date"], "left").fillna(
        0, ["known_orders", "prior_volatility"]
    )
