"""Boundary tests for labels, joins and features, with hand-computed expected values."""

import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import round_half_even, probability_bin
from duewatch.functions.payment import risk_band, risk_score, sku_class
from duewatch.operators import encoding, profiles
from duewatch.operators.feature_table import (
    PaymentHistory,
    build_feature_table,
    prepare_inputs,
)
from duewatch.operators.matching import join_orders
from duewatch.operators.sales import (
    sort_orders_by_date,
    label_sales,
    prepare_sale_orders,
)
from duewatch.runtime import materialize, create_small_df
from duewatch.schemas import ENCODED_COLUMNS, LABEL, SchemaError
from tests.comparison import assert_same_rows
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.rows import ledger_of, orders_of, values

NAN = float("nan")


def evaluate_expression(spark, expression, numbers):
    df = create_small_df(spark, list(enumerate(numbers)), "n int, x double")
    return values(df.withColumn("result", expression(F.col("x"))), "result", "n")


def test_keeps_only_sales_with_positive_quantity(spark):
    types = [
        {"transaction_type": txn_type} for txn_type in ("sale", "SALE ", "RETURN", None)
    ]
    quantities = [{"quantity": quantity} for quantity in (0, -1, None)]
    assert values(
        label_sales(ledger_of(spark, {}, *types, *quantities)), "transaction_id"
    ) == [0]


def test_overdue_label_edge_cases(spark):
    cases = [
        ("PAID", 60.0, 0),
        ("PAID", 60.5, 1),
        ("PAID", NAN, 0),
        ("PENDING", None, 0),
    ]
    cases += [
        ("WRITTEN_OFF", 10.0, 1),
        ("WRITTEN_OFF", None, 1),
        ("written_off", 1.0, 0),
    ]
    ledger = ledger_of(
        spark, *[{"payment_status": s, "days_to_payment": d} for s, d, _ in cases]
    )
    assert values(label_sales(ledger), LABEL) == [label for _, _, label in cases]


def test_sku_class_upper_bounds_are_inclusive(spark):
    assert evaluate_expression(
        spark, sku_class, [0, 0.1, 0.11, 0.25, 0.5, 0.51, 1]
    ) == [0, 0, 1, 1, 2, 3, 3]


def test_risk_bands_include_lower_bound_and_use_unrounded_probability(spark):
    bands = evaluate_expression(
        spark, lambda p: risk_band(p, 0.3), [0.29, 0.3, 0.5, 0.74999, 0.75, None]
    )
    assert bands == ["Low", "Medium", "High", "High", "Very High", None]
    assert evaluate_expression(spark, risk_score, [0.74999]) == [75.0]
    assert evaluate_expression(spark, lambda p: risk_band(p, 0.6), [0.49, 0.55]) == [
        "Low",
        "High",
    ]


def test_rounding_and_binning_are_exact_for_doubles(spark):
    assert evaluate_expression(
        spark, lambda x: round_half_even(x, 2), [0.125, 0.375]
    ) == [0.12, 0.38]
    bin_edges = [i / 100 for i in range(101)]
    assert evaluate_expression(
        spark, lambda p: probability_bin(p, 100), bin_edges
    ) == list(range(101))
    below_edges = [p * (1 - 2**-52) for p in bin_edges[1:]]
    assert evaluate_expression(
        spark, lambda p: probability_bin(p, 100), below_edges
    ) == list(range(100))


def test_profile_excludes_missing_delays_from_stats_but_counts_them_as_on_time(spark):
    orders = orders_of(
        spark,
        {"days_to_payment": 30.0, "qty_delivered": 1.0},
        {"days_to_payment": 90.0, "qty_delivered": 2.0, "order_id": None},
        {"days_to_payment": NAN, "qty_delivered": 3.0},
        {"distributor_id": 8, "days_to_payment": 10.0, "payment_status": "WRITTEN_OFF"},
        {"distributor_id": 9, "days_to_payment": None, "qty_delivered": None},
        {"distributor_id": None},
    )
    assert_same_rows(
        profiles.distributor_profiles(prepare_sale_orders(orders)),
        [
            (7, 60.0, 1 / 3, statistics.stdev([30, 90]), 2, 200.0),
            (8, 10.0, 0.0, 0.0, 1, 400.0),
            (9, None, 0.0, 0.0, 1, None),
        ],
    )


def test_pooled_volatility_is_numerically_stable(spark):
    delays = [100_000 + n / 1000 for n in range(6)]
    overrides = [
        {"order_date": date(2024, 1, 1 + n // 2), "days_to_payment": delay}
        for n, delay in enumerate(delays)
    ]
    orders = prepare_sale_orders(orders_of(spark, *overrides))
    is_early = F.col("order_date") < date(2024, 1, 2)
    early, late = (
        profiles.payment_totals(orders.filter(cond)) for cond in (is_early, ~is_early)
    )
    sale = join_orders(
        label_sales(ledger_of(spark, {"date": date(2400, 1, 1)})), orders
    )

    merged = profiles.merge_stored_totals(late, early).select(
        *profiles.profile_measures()
    )
    actual = [
        merged.first().payment_volatility,
        values(profiles.trailing_profiles(orders), "payment_volatility", "order_date")[
            -1
        ],
        profiles.with_prior_profile(sale, orders).first().prior_volatility,
    ]
    assert actual == pytest.approx([statistics.stdev(delays)] * 3, rel=1e-7)


def test_prior_profile_includes_order_only_after_order_date_and_payment(spark):
    order_date = date(2024, 2, 1)
    orders = prepare_sale_orders(
        orders_of(spark, *[{"days_to_payment": d} for d in (-3, 2, 2.5, 1e300)])
    )
    sale_rows = [(7, order_date + timedelta(days)) for days in range(4)]
    sales = create_small_df(spark, sale_rows, "distributor_id long, date date")
    profiled_df = profiles.with_prior_profile(sales, orders)
    assert values(profiled_df, "known_orders", "date") == [0, 1, 1, 3]


def test_orders_are_sorted_and_ties_share_a_rank(spark):
    keys = [
        (None, None),
        (date(2024, 1, 2), None),
        *[(date(2024, 1, 2), 5)] * 2,
        (None, 1),
    ]
    orders = orders_of(spark, *[{"order_date": day, "order_id": n} for day, n in keys])
    ranked = (
        sort_orders_by_date(prepare_sale_orders(orders))
        .select("sort_rank", "order_id")
        .collect()
    )
    assert ranked == [(1, 5), (1, 5), (3, None), (4, 1), (5, None)]


def test_unmatched_sale_is_imputed_with_defaults_and_medians(spark):
    delays = {1: 1.0, 2: 2.0, 3: 3.0, 4: 10.0}
    orders = [
        {"order_id": n, "distributor_id": n, "days_to_payment": d}
        for n, d in delays.items()
    ]
    unmatched_sale = {
        "reference_id": 5,
        "sku_id": None,
        "unit_cost": 0.0,
        "discount_pct": None,
    }
    table = build_feature_table(
        ledger_of(spark, unmatched_sale, *[{"reference_id": n} for n in delays]),
        orders_of(spark, *orders, {"order_id": 5, "transaction_type": "RETURN"}),
    )
    row = table.rows.filter(F.col("transaction_id") == 0).first()
    assert (row.order_id, row.rolling_avg_delay, row.vendor_class) == (None, 2.5, 0)
    assert (row.fulfillment_rate_pct, row.is_partial_delivery, row.qty_gap) == (
        100,
        0,
        0,
    )
    assert (row.transaction_value, row.price_to_cost_ratio, row.discount_x_margin) == (
        500,
        1,
        None,
    )


def test_schema_error_lists_missing_columns_of_both_inputs(spark):
    ledger = ledger_of(spark).drop("date", "category")
    orders = orders_of(spark).drop("unit_cost")
    with pytest.raises(
        SchemaError, match="ledger: category, date; missing from orders: unit_cost"
    ):
        build_feature_table(ledger, orders)


def test_extra_ledger_columns_pass_through_unless_they_collide(spark):
    ledger = ledger_of(spark, {})
    orders = orders_of(spark, {})
    with pytest.raises(SchemaError, match="collide with derived ones: Distributor_ID"):
        build_feature_table(ledger.withColumn("Distributor_ID", F.lit(1)), orders)
    table = build_feature_table(ledger.withColumn("net wt. kg", F.lit(NAN)), orders)
    assert table.rows.first()["net wt. kg"] is None


def test_encoding_uses_code_point_order_for_inline_and_join_lookups(spark):
    texts = [*EDGE_CASE_TEXTS, "Z", "a", 'it\'s "\\"', None]
    sales = label_sales(ledger_of(spark, *[{"category": text} for text in texts]))
    vocabulary = materialize(encoding.fit_vocabulary(sales))
    sales_with_unseen = sales.unionByName(
        label_sales(ledger_of(spark, {"category": "new"}))
    )

    sorted_texts = sorted(text for text in texts if text is not None)
    expected = [
        (text, sorted_texts.index("nan" if text is None else text)) for text in texts
    ]
    for inline_limit in (1000, 2):
        encoded_df = encoding.with_codes(sales_with_unseen, vocabulary, inline_limit)
        assert encoded_df.columns[-4:] == list(ENCODED_COLUMNS.values())
        assert_same_rows(
            encoded_df.select("category", "category_enc"), [*expected, ("new", None)]
        )
    assert encoding.next_free_codes(vocabulary)["category_enc"] == len(sorted_texts)


def test_payment_history_save_load_round_trip(spark, output):
    orders = orders_of(spark, {"days_to_payment": None})
    history = PaymentHistory.learn(*prepare_inputs(ledger_of(spark, {}), orders))
    history.save(output)
    restored = PaymentHistory.load(spark, output)
    assert restored.medians == history.medians
    assert "rolling_avg_delay" not in restored.medians
    assert_same_rows(restored.profiles, history.profiles)
    assert_same_rows(restored.sku_classes, history.sku_classes)
