"""Ordinal encoding of the four categorical fields.

A vocabulary is represented as a DataFrame, or as per-field lists that are saved with a model.
In both, a value's code is its index in code point order.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.text import string_array_literal
from duewatch.operators.ordering import with_running_totals
from duewatch.schemas import ENCODED_COLUMNS, TEXT_FIELDS
from duewatch.settings import MISSING_TEXT

ValueLists = Mapping[str, Sequence[str]]

# Maximum number of values to inline in the query plan. Above it, use a join or a hash lookup.
MAX_INLINE_VALUES = 1000


def field_text(field: str) -> Column:
    """Cast a field to string for encoding, replacing null with ``MISSING_TEXT``."""
    return F.coalesce(F.col(field).cast("string"), F.lit(MISSING_TEXT))


def _count_field_values(df: DataFrame, field_exprs: Mapping[str, Column]) -> DataFrame:
    """Return the ``row_count`` for each ``field`` and non-null ``field_value``."""
    return (
        df.select(*[expr.alias(field) for field, expr in field_exprs.items()])
        .unpivot([], list(field_exprs), "field", "field_value")
        .filter(F.isnotnull("field_value"))
        .groupBy("field", "field_value")
        .agg(F.count("*").alias("row_count"))
    )


def fit_vocabulary(sales: DataFrame) -> DataFrame:
    """Return one row per ``field`` and ``field_value``, with its ``code`` and ``sale_count``."""
    counts = _count_field_values(
        sales, {field: field_text(field) for field in TEXT_FIELDS}
    )
    categories = counts.withColumn("values", F.lit(1))
    return with_running_totals(
        categories, ["field"], ["field_value"], ["values"]
    ).select(
        "field",
        "field_value",
        (F.col("values_so_far") - 1).cast("int").alias("code"),
        F.col("row_count").alias("sale_count"),
    )


def to_value_lists(vocabulary: DataFrame) -> dict[str, list[str]]:
    """Collect the vocabulary into one list per field, sorted by code."""
    entries = (
        vocabulary.select("code", "field", "field_value").toArrow().sort_by("code")
    )
    field_tables = {
        field: entries.filter(pc.field("field") == field) for field in TEXT_FIELDS
    }
    return {
        field: table["field_value"].to_pylist() for field, table in field_tables.items()
    }


def encode_category(categories: Sequence[str], value: Column) -> Column:
    """Return the zero-based index of ``value`` in ``categories``, or null if it is not found."""
    if len(categories) <= MAX_INLINE_VALUES:
        position = F.array_position(string_array_literal(categories), value).cast("int")
        # A conditional on the position would search the array twice for every row.
        codes = F.from_json(
            F.lit(json.dumps([None, *range(len(categories))])), "array<int>"
        )
        return F.get(codes, position)
    category_array = pa.array(categories, pa.string())

    @F.arrow_udf("int")
    def lookup_codes(values: pa.Array) -> pa.Array:
        return pc.index_in(values, category_array)

    return lookup_codes(value)


def category_code_columns(value_lists: ValueLists) -> dict[str, Column]:
    """Return the four encoded columns by name. Unseen values are encoded as null."""
    return {
        code_col: encode_category(value_lists[field], field_text(field))
        for field, code_col in ENCODED_COLUMNS.items()
    }


def with_codes(
    df: DataFrame, vocabulary: DataFrame, max_inline: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Add the four encoded columns from a stored or materialized vocabulary, null where unseen."""
    value_lists = to_value_lists(vocabulary.limit(max_inline + 1))
    if sum(map(len, value_lists.values())) <= max_inline:
        return df.withColumns(category_code_columns(value_lists))
    for field, code_col in ENCODED_COLUMNS.items():
        lookup = vocabulary.filter(F.col("field") == field).select(
            F.col("field_value").alias("_text"), F.col("code").alias(code_col)
        )
        df = df.join(lookup, field_text(field) == F.col("_text"), "left").drop("_text")
    return df


def next_free_codes(vocabulary: DataFrame) -> dict[str, int]:
    """Return the first unused code per encoded column, for out-of-vocabulary values."""
    cardinalities = dict(vocabulary.groupBy("field").count().collect())
    return {
        code_col: cardinalities.get(field, 0)
        for field, code_col in ENCODED_COLUMNS.items()
    }


def find_unseen_values(df: DataFrame, value_lists: ValueLists) -> DataFrame:
    """Return each out-of-vocabulary ``field_value`` with its row count and fraction of all rows."""
    unseen_exprs = {
        field: F.when(
            encode_category(value_lists[field], field_text(field)).isNull(),
            field_text(field),
        )
        for field in TEXT_FIELDS
    }
    fraction = F.col("row_count") / df.select(F.count("*")).scalar()
    return _count_field_values(df, unseen_exprs).withColumn("row_share", fraction)
