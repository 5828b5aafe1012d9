"""Scalability tests for query plan efficiency and data skew handling."""

import json
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from duewatch.models.scoring import with_scores
from duewatch.operators.audits import find_duplicate_ids
from duewatch.operators.feature_table import build_feature_table
from duewatch.operators.matching import ORDER_COLUMNS, join_orders, order_join_condition
from duewatch.operators.sales import label_sales, prepare_sale_orders
from duewatch.queries import audits, evaluation, exports, features, history
from duewatch.runtime import materialize
from duewatch.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.rows import ledger_of, orders_of

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SMALL_SCALE_SKEW_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.debug.maxToStringFields": "1000"})

    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    plan = plan_of(features.margin_features(spark, small_data))
    (filters,), (schema,) = re.findall("PushedFilters: .*", plan), re.findall(
        "ReadSchema: .*", plan
    )
    assert (
        "EqualTo(transaction_type,SALE)" in filters
        and "GreaterThan(quantity,0)" in filters
    )
    assert "remarks" not in schema and "Exchange" not in plan


def test_scoring_evaluates_model_once_without_shuffle(
    spark, small_data, bundle, plan_of
):
    plan = plan_of(
        with_scores(read_table(spark, small_data, "new_transactions"), bundle)
    )
    assert plan.count("tree_probability(") == 1
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


def test_filtering_rejected_records_does_not_repeat_parsing(spark, small_data, plan_of):
    plan = plan_of(exports.export_record_rejects(spark, small_data))
    assert plan.count("split(_text") == 2


def test_worklist_applies_window_group_limit_before_shuffle(spark, small_data, plan_of):
    assert "row_number(), 50, Partial" in plan_of(
        history.collection_worklist(spark, small_data)
    )


@pytest.mark.parametrize(
    "query",
    [
        features.build_feature_table,
        features.point_in_time_profiles,
        features.sale_orders_by_date,
        audits.product_class_leakage,
        evaluation.ranking_curves,
    ],
)
def test_large_tables_do_not_require_broadcast_or_single_partition(
    spark, small_data, settings, plan_of, query
):
    settings(CLUSTER_LIKE_CONF)
    plan = plan_of(query(spark, small_data), "simple")
    assert not re.search("Broadcast|Cartesian", plan)
    # A global ranking may only shuffle its per-range subtotals into a single partition.
    for exchange_input in re.findall(r"SinglePartition.*\n(.*)", plan):
        assert re.search(r"HashAggregate\(keys=\[_range#\d+\]", exchange_input)


@pytest.mark.parametrize("crowded_id", [5, None])
def test_skewed_order_id_is_spread_across_partitions(spark, settings, crowded_id):
    settings(CLUSTER_LIKE_CONF)
    skewed_rows = [
        {"order_id": crowded_id, "distributor_id": n % 150} for n in range(300)
    ]
    orders = prepare_sale_orders(
        orders_of(spark, *skewed_rows, *[{"order_id": 1}] * 12, {"order_id": 2})
    )
    postings = [
        {"reference_id": order_id} for order_id in (crowded_id, crowded_id, 1, 2, 3)
    ]
    sales = label_sales(ledger_of(spark, *postings))

    joined = join_orders(sales, orders, rows_per_lane=3)

    assert_same_rows(
        joined,
        sales.join(orders.select(*ORDER_COLUMNS), order_join_condition(), "left"),
    )
    assert largest_task_share(joined) < 1 / 3


def test_high_fanout_join_of_small_inputs_is_spread_across_partitions(spark):
    orders = orders_of(
        spark, *[{"order_id": None, "distributor_id": n} for n in range(900)]
    )
    ledger = ledger_of(spark, *[{"reference_id": None}] * 700, {"reference_id": 3})
    sales = label_sales(ledger.withColumn("net wt. kg", F.lit(1)).coalesce(1))
    joined = join_orders(sales, prepare_sale_orders(orders.coalesce(1)))
    assert (
        joined.count()
        == joined.select("transaction_id", "distributor_id").distinct().count()
    )
    assert joined.count() == 900 * 700 + 1
    assert largest_task_share(joined) < 1 / 3


@pytest.mark.parametrize(
    ("job", "joins"),
    [
        (lambda sales, orders: find_duplicate_ids(sales, "reference_id"), 1),
        (join_orders, 1),
        (lambda sales, orders: join_orders(sales, orders, rows_per_lane=1), 3),
    ],
    ids=["repeated ids", "plain join", "join with another id crowding the orders"],
)
def test_aqe_splits_skewed_sales_join_key(spark, settings, plan_of, job, joins):
    settings(CLUSTER_LIKE_CONF | SMALL_SCALE_SKEW_CONF)
    postings = [{"reference_id": n if n % 2 else 0} for n in range(20_000)]
    sales = materialize(label_sales(ledger_of(spark, *postings)).repartition(8))
    result = job(
        sales,
        prepare_sale_orders(orders_of(spark, *[{"order_id": n} for n in (0, 1, 1)])),
    )
    result.toArrow()
    assert len(re.findall(r"Join\(skew=true\)", plan_of(result, "simple"))) == joins


@pytest.mark.parametrize("key", ["sku_id", "distributor_id"])
def test_aqe_splits_skewed_product_or_distributor_key(spark, settings, plan_of, key):
    settings(CLUSTER_LIKE_CONF | SMALL_SCALE_SKEW_CONF)
    id_columns = ("reference_id", "order_id", "sku_id", "distributor_id")
    rows = [
        dict.fromkeys(id_columns, n) | {key: n % 2 * n, "days_to_payment": 90}
        for n in range(20_000)
    ]
    tables = (
        materialize(make_df(spark, *rows).repartition(8))
        for make_df in (ledger_of, orders_of)
    )
    result = build_feature_table(*tables).rows
    result.toArrow()
    assert f"Join(skew=true) [{key}" in plan_of(result, "simple")


def test_categorical_encoding_uses_one_lookup_per_column(
    spark, bundle, small_data, plan_of
):
    encoded_df = read_table(spark, small_data, "new_transactions").withColumns(
        bundle.codes()
    )
    assert plan_of(encoded_df).count("array_position(") == len(bundle.codes())
