"""Strict parsers from strings to typed values. Each returns null for invalid input.

Spark's built-in casts are sometimes too lenient ('1d' and 'Infinity' are doubles, 'y' is true) and
sometimes too strict ('12.0' is rejected as an integer).
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and export tools use to represent missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_SHORT_INTEGER_PATTERN = r"\A-?\d{1,18}+(?:\.0++)?\z"
_SHORT_DECIMAL_PATTERN = r"\A-?\d{1,18}+(?:\.\d++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array, passed to Spark as a single literal regardless of its size."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def null_if_missing(value: Column) -> Column:
    """Replace any of the :data:`NULL_MARKERS` with null."""
    return F.when(~value.isin(*NULL_MARKERS), value)


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Allows a sign, exponent and surrounding spaces."""
    parsed = text.try_cast("double")
    is_finite_number = text.rlike(_NUMBER_PATTERN) & (F.abs(parsed) < float("inf"))
    return F.when(text.rlike(_SHORT_DECIMAL_PATTERN) | is_finite_number, parsed)


def to_integer(text: Column) -> Column:
    """Parse a whole number that fits in 64 bits, such as '12', '12.0' or '1.2e1'.

    The result is never converted via a double, which would lose precision for long identifiers.
    A value is whole if rounding leaves its significant digits unchanged.
    """
    magnitude = F.abs(to_number(text))
    rounded = F.when(magnitude < 0.5, 0).when(
        magnitude < 1e19, text.try_cast("decimal(20,0)")
    )
    is_integer = _significant_digits(rounded.cast("string")) == _significant_digits(
        text
    )
    fast_path = F.when(
        text.rlike(_SHORT_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )
    return fast_path.when(is_integer, rounded.try_cast("bigint"))


def _significant_digits(numeric_text: Column) -> Column:
    return F.btrim(F.regexp_replace(numeric_text, r"[eE].*|\D", ""), F.lit("0"))


def to_boolean(text: Column) -> Column:
    """Parse '1', '0', 'true' or 'false' (case-insensitive) as a boolean."""
    return F.when(text.rlike(r"(?i)\A(?:1|true)\z"), True).when(
        text.rlike(r"(?i)\A(?:0|false)\z"), False
    )


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


_CONVERSIONS = {
    "double": to_number,
    "bigint": to_integer,
    "boolean": to_boolean,
    "date": to_date,
}


def to_type(text: Column, dtype: str) -> Column:
    """Parse text as the Spark type ``dtype``. Strings are returned unchanged."""
    return text if dtype == "string" else _CONVERSIONS[dtype](text)
