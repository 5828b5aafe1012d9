"""Tests that JSON request validation matches Python's json module and the schema rules."""

import json
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from duewatch.plans.scoring import (
    UnscorableError,
    score_batches,
    score_requests,
    score_one,
)
from duewatch.runtime import create_small_df
from tests.brute_force import StoredModel, parse_json, read_table_rows
from tests.comparison import assert_same_rows
from tests.rows import TRANSACTION

VALID_BODY = json.dumps(TRANSACTION)
UNSEEN_CATEGORY_BODY = json.dumps({**TRANSACTION, "region": "Atlantis"})


def read_json_bodies(data_dir, table, key):
    return [
        (row[key], parse_json(row["body"])) for row in read_table_rows(data_dir, table)
    ]


def test_scores_large_batch_and_quarantines_invalid_batches_with_reasons(
    spark, bundle, output
):
    bodies = [
        f"[{','.join([VALID_BODY] * 3000)}]",
        f"[{VALID_BODY},{UNSEEN_CATEGORY_BODY},null]",
        VALID_BODY,
        "[]",
    ]
    batches = create_small_df(
        spark, list(enumerate(bodies)), "batch_id bigint, body string"
    )

    scored_df = score_batches(batches, bundle, output)

    assert_same_rows(
        scored_df.select("batch_id", "index"), [(0, index) for index in range(3000)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine/batches").drop("run"),
        [
            (1, bodies[1], 1, [("body", "not_an_object"), ("region", "unseen")]),
            (2, VALID_BODY, None, [("body", "not_an_array")]),
        ],
    )


def test_score_one_coerces_types_and_rejects_invalid_input(spark, bundle, small_data):
    typed = {
        "quantity": np.int64(5),
        "total_value": Decimal(500),
        "discount_pct": np.float32(10),
    }
    missing = {"qty_gap": None, "margin_pct": np.nan, "dist_txn_count": pd.NA}
    actual = score_one(
        spark, pd.Series({"extra": [1], **TRANSACTION, **typed, **missing}), bundle
    )
    expected = StoredModel(small_data).answer(TRANSACTION | dict.fromkeys(missing, 0))
    assert tuple(actual.values()) == (*expected, bundle.threshold)
    with pytest.raises(UnscorableError, match="has not seen the channel 'online'"):
        score_one(spark, {**TRANSACTION, "channel": "online"}, bundle)
    with pytest.raises(UnscorableError, match="quantity 'ten' is no number"):
        score_one(spark, {**TRANSACTION, "quantity": "ten"}, bundle)
    with pytest.raises(UnscorableError, match="lacks region"):
        score_one(spark, pd.Series(TRANSACTION).drop("region"), bundle)
