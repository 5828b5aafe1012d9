"""Predefined queries over a data directory with one ``<table>.parquet`` per table.

Each query takes ``(spark, data_dir)``, returns a DataFrame and treats ``data_dir`` as read-only.
Queries that write, such as the loaders and streams, use a new directory under the cluster's shared
directory. To set the output path, call the job in :mod:`duewatch.plans` or
:mod:`duewatch.streaming` directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duewatch.queries import (
    audits,
    evaluation,
    exports,
    features,
    history,
    scoring,
    streams,
)


def all_queries() -> list[Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in pipeline order, from ingestion to training, scoring and monitoring."""
    return [
        member
        for module in (exports, audits, features, evaluation, scoring, history, streams)
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    ]
