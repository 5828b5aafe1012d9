"""Spark session setup and utilities for scratch storage, caching, partitioning and concurrency."""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE broadcasts growing tables based only on their runtime size, and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so keep it on disk in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column operation triples the time to build wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Approximate maximum size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A function that writes a DataFrame to storage and reads it back.
Store = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with ``SESSION_DEFAULTS``, overridden by ``conf``."""
    builder = SparkSession.builder.appName("duewatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="duewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/duewatch/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared directory and read it back.

    The table is computed once, survives executor loss, allows column pruning, and gives the
    optimizer an accurate size for broadcast decisions. It is deleted when the application exits.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, "scratch")
    materialized = _write_scratch(rows, scratch_dir)
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return materialized


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield lambda rows: _write_scratch(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _write_scratch(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # Upstream shuffle files are no longer needed once the table is written.
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous = {
        key: old for key, new in values.items() if (old := spark.conf.get(key)) != new
    }
    try:
        for key in previous:
            spark.conf.set(key, values[key])
        yield
    finally:
        for key, old in previous.items():
            spark.conf.set(key, old)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions (e.g. in a micro-batch) and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object and its code via cloudpickle, as Spark does for closures."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    values = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(values), struct_type)


def create_single_column_df(
    spark: SparkSession, name: str, values: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one string column, for reports that need a row for every value."""
    return create_small_df(spark, [(value,) for value in values], f"{name} string")


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition before expensive work if the input is streaming or would leave many cores idle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    # Always repartition streams, since any micro-batch may consist of a single file.
    return (
        rows.repartition(parallelism)
        if rows.isStreaming or _is_underpartitioned(rows, parallelism)
        else rows
    )


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition rows exploded from text to avoid skew, since one text may yield most of them."""
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def _is_underpartitioned(rows: DataFrame, parallelism: int) -> bool:
    files = rows.inputFiles()
    resolved_paths = (
        resolve_hadoop_path(rows.sparkSession, unquote(file)) for file in files
    )
    sizes = (fs.getFileStatus(path).getLen() for fs, path in resolved_paths)
    return len(files) < parallelism and sum(sizes) / _ROW_GROUP_BYTES < parallelism / 2


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
