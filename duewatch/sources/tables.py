"""Table readers for Parquet and for CSV files that share the same columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.text import (
    string_array_literal,
    to_integer,
    to_type,
    null_if_missing,
)
from duewatch.runtime import materialize
from duewatch.schemas import IDENTIFIERS, TableSchema
from duewatch.sources.csv_records import cells_of, list_files, read_records


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger table from ``data_dir``."""
    return read_table(spark, data_dir, "financial_tracking")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders table from ``data_dir``."""
    return read_table(spark, data_dir, "sales_transactions")


def read_csv_table(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read CSV files of any size whose headers list the same columns, in any order.

    The job fails on empty or hidden files, mismatched columns, records with too many cells, and
    values that cannot be cast to their column type. To quarantine these instead, see
    :mod:`duewatch.sources.csv_exports`.

    Extra columns and dates remain strings. So do identifiers, which may be non-numeric; numeric
    ones have any trailing '.0' removed so that they still join across tables.
    """
    files = list_files(spark, path)
    if unreadable_paths := [
        file.location for file in files if file.is_hidden or not file.size
    ]:
        raise ValueError(
            f"Cannot read empty or hidden files: {', '.join(unreadable_paths)}"
        )
    records = read_records(spark, [file.location for file in files])
    is_header = F.col("row_no") == 0
    cells = cells_of(F.col("text"))
    headers = materialize(
        records.filter(is_header).select("file_path", cells.alias("header"))
    )
    columns = headers.agg(F.min_by("header", "file_path")).first()[0] or []
    if mismatch := headers.filter(
        F.sort_array("header") != F.sort_array(string_array_literal(columns))
    ).first():
        raise ValueError(
            f"{mismatch.file_path} has other columns than the first file: {mismatch.header}"
        )

    positions = F.transform(
        string_array_literal(columns),
        lambda name: F.array_position("header", name).cast("int"),
    )
    error_message = F.format_string(
        "Record %d of %s has too many cells", "row_no", "file_path"
    )
    values = F.transform(
        "places", lambda position: null_if_missing(F.get("cells", position - 1))
    )
    validated = F.when(F.size("cells") <= len(columns), values).otherwise(
        F.raise_error(error_message)
    )
    return (
        records.filter(~is_header)
        .join(headers.select("file_path", positions.alias("places")), "file_path")
        .withColumn("cells", cells)
        # explode() blocks predicate pushdown, so downstream filters do not re-parse the cells.
        .select(F.explode(F.array(validated)).alias("texts"))
        .select(
            [
                _cast_or_raise(F.col("texts")[i], name, schema)
                for i, name in enumerate(columns)
            ]
        )
        .toDF(*[name or f"_c{i}" for i, name in enumerate(columns)])
    )


def _cast_or_raise(cell: Column, name: str, schema: TableSchema) -> Column:
    data_type = schema.types.get(name, "string")
    if name in IDENTIFIERS and name in schema.types:
        return F.coalesce(to_integer(cell).cast("string"), cell)
    if data_type in ("string", "date"):
        return cell
    error_message = F.concat(F.lit(f"Bad value in {schema.name} column {name}: "), cell)
    value = to_type(cell, "double" if data_type == "bigint" else data_type)
    return F.when(cell.isNotNull(), F.coalesce(value, F.raise_error(error_message)))
