"""Output writers. Each output is written to a named subdirectory of a caller-provided folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from duewatch.runtime import run_concurrently, resolve_hadoop_path

# Use RFC 4180 quoting and preserve whitespace. By default, Spark backslash-escapes and trims.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new Parquet table to ``<folder>/<name>`` and return a DataFrame that reads it."""
    path = f"{folder}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write new tables concurrently with :func:`write_table`, using the keywords as table names."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, df, folder, name) for name, df in tables.items()]
    return run_concurrently(spark, *writes)


def build_quarantine_tables(**tables: DataFrame) -> dict[str, DataFrame]:
    """Key rejected rows by ``quarantine/<keyword>/run=<run_id>`` for :func:`write_tables`.

    Each run adds its own partition, so a rerun neither fails nor overwrites earlier rejects.
    """
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return {f"quarantine/{name}/run={run_id}": df for name, df in tables.items()}


def overwrite_csv(
    rows: DataFrame, folder: str, name: str, separator: str = ","
) -> DataFrame:
    """Write CSV files with headers to ``<folder>/<name>`` and return a DataFrame that reads them.

    Only previous Spark output is overwritten. Anything else at the path raises ``FileExistsError``.
    """
    spark = rows.sparkSession
    path = f"{folder}/{name}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        for entry in file_system.listStatus(hadoop_path):
            if (
                not entry.getPath()
                .getName()
                .startswith(("part-", "_SUCCESS", "_temporary"))
            ):
                raise FileExistsError(
                    f"{entry.getPath()} is not part of an earlier output"
                )
    rows.write.options(sep=separator, **_CSV_DIALECT).csv(path, mode="overwrite")
    reader = spark.read.schema(rows.schema).options(
        sep=separator, multiLine=True, **_CSV_DIALECT
    )
    # A null marker that never occurs in the data keeps quoted empty strings distinct from nulls.
    return reader.csv(path, nullValue=uuid.uuid4().hex)
