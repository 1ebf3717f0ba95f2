"""Helpers for materializing, caching and scheduling intermediate results."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce, wraps
from typing import Any, Self

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sillon.sources import files

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_SMALL_INPUT_BYTES_PER_CORE = 2**21
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_checkpoint_dir_lock = threading.Lock()
_writes_lock = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()
_job_scratch: ContextVar["Scratch | None"] = ContextVar("job_scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    Clusters must set ``spark.checkpoint.dir``. Local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sillon-"))
        return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table on shared storage and return a scan of that table.

    This truncates the lineage, survives executor loss, and gives readers column pruning and accurate size statistics.
    The table is dropped when the enclosing :func:`releases_scratch` job ends, or otherwise on application exit.
    """
    return (_job_scratch.get() or Scratch(frame.sparkSession)).keep(frame)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job so that its scratch tables are dropped when it ends.

    The result must not depend on those tables: it must be stored elsewhere or be a small local DataFrame.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with Scratch(spark) as scratch:
            token = _job_scratch.set(scratch)
            try:
                return job(spark, *args, **kwargs)
            finally:
                _job_scratch.reset(token)

    return wrapper


class Scratch:
    """Context manager that tracks scratch tables, as written by :func:`materialize`, and drops them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._scans: dict[str, DataFrame | None] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._drop(list(self._scans))

    def folder(self) -> str:
        """Register and return a unique scratch path for a table that the caller writes itself."""
        path = new_scratch_path(self._spark)
        self._scans[path] = None
        return path

    def keep(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` to a new scratch table and return a scan of it."""
        path = self.folder()
        with releasing_shuffles(frame.sparkSession):
            frame.write.parquet(path)
        self._scans[path] = scan_df = self._spark.read.schema(frame.schema).parquet(
            path
        )
        return scan_df

    def release(self, df: DataFrame) -> None:
        """Drop a scratch table early. DataFrames not returned by :meth:`keep` are ignored."""
        self._drop([path for path, scan_df in self._scans.items() if scan_df is df])

    def _drop(self, paths: list[str]) -> None:
        for path in paths:
            del self._scans[path]
            fs, hadoop_path = files.resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path.getParent(), True)
            fs.cancelDeleteOnExit(hadoop_path.getParent())


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory that is deleted on application exit."""
    parent_dir = new_checkpoint_path(spark, "scratch")
    fs, hadoop_path = files.resolve_hadoop_path(spark, parent_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{parent_dir}/table"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a write finishes instead of waiting for garbage collection.

    Safe to use concurrently from multiple threads. An explicit session setting is not overridden.
    """
    with _writes_lock:
        if (
            manages_config := spark in _active_writes
            or spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if manages_config:
            with _writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONFIG_KEY)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without executing it."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) < parallelism * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, so stragglers do not idle the cluster, and return their results."""
    with ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few summary rows as a local relation, so reading it launches no tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_rows_per_frame(dfs_by_name: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single query."""
    names_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in dfs_by_name.items()
    )
    return dict.fromkeys(dfs_by_name, 0) | dict(
        names_df.groupBy("name").count().collect()
    )
