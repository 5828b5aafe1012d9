"""Tests that order statistics and running totals match a full sort, even on skewed data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duewatch.operators.ordering import with_running_totals
from duewatch.operators.quantiles import REFINEMENT_BINS, Distribution, exact_medians
from duewatch.runtime import create_small_df
from tests.comparison import assert_same_rows

COUNT = 6 * REFINEMENT_BINS


@pytest.fixture(scope="module")
def crowded():
    rng = np.random.default_rng(3)
    return pd.DataFrame(
        {
            "weight": rng.integers(0, 4, COUNT),
            "a_third_equal": np.where(
                rng.random(COUNT) < 1 / 3, 0.1, rng.normal(size=COUNT)
            ),
            "neighbours": 1 + rng.integers(0, 5000, COUNT) * 2.0**-52,
            "nested": 1 + 2.0 ** -rng.uniform(8, 50, COUNT),
            "all_sizes": rng.choice([-1, 0, 1], COUNT)
            * 10 ** rng.uniform(-320, 308, COUNT),
            "endless": rng.choice([-np.inf, -0.0, 0.0, np.inf], COUNT),
        }
    )


def test_values_at_ranks_are_exact(spark, crowded):
    fields = {name: F.col(name) for name in crowded.columns[1:]}
    distribution = Distribution(spark.createDataFrame(crowded), fields, F.col("weight"))
    size = int(crowded.weight.sum())
    expected = {
        (name, rank): np.sort(crowded[name].repeat(crowded.weight))[rank - 1]
        for name in fields
        for rank in (1, 2, size // 3, size // 2, size // 2 + 1, size)
    }
    assert distribution.size("nested") == size
    assert (
        distribution.values_at([*expected, ("nested", 0), ("nested", size + 1)])
        == expected
    )


def test_bigint_values_keep_full_precision(spark):
    numbers = [-(2**63), -(2**63) + 1, 0, 2**63 - 3, 2**63 - 2, 2**63 - 1]
    df = create_small_df(spark, [(number,) for number in numbers], "n bigint")
    expected = {("n", rank): number for rank, number in enumerate(numbers, 1)}
    assert Distribution(df, {"n": F.col("n")}).values_at(expected) == expected


def test_medians_interpolate_and_skip_all_null_columns(spark):
    df = create_small_df(
        spark, [(x, None) for x in (1, 2, 3, 10, None)], "x double, unset double"
    )
    fields = {name: F.col(name) for name in df.columns}
    assert exact_medians(df, fields) == {"x": 2.5}
    assert exact_medians(df, fields, lower=True) == {"x": 2}
    assert exact_medians(df.limit(0), fields) == {}


def test_running_totals_accumulate_across_range_partitions(spark, settings):
    df = spark.range(5000).select(
        "id", F.when(F.col("id") % 3 > 0, "most").alias("group")
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals = with_running_totals(df, ["group"], [F.desc("id")], ["id"])

    expected = df.toPandas().sort_values("id", ascending=False)
    ids = expected.groupby("group", dropna=False).id
    expected = expected.assign(id_total=ids.transform("sum"), id_so_far=ids.cumsum())
    assert_same_rows(totals.select(*expected.columns), expected.values)
