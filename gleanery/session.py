"""SparkSession setup and helpers that depend on the cluster configuration."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Maximum row count for broadcasting a narrow, fixed-width table (a few tens of megabytes).
MAX_BROADCAST_ROWS = 1_000_000
# Target batch size for transferring large values, such as files or pages, between the JVM and Python.
PYTHON_BATCH_BYTES = 2 << 20

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Directories written by ``materialize_parquet`` within this thread's innermost ``temporary_steps`` block.
_INTERMEDIATE_PATHS: ContextVar[list[str]] = ContextVar("steps")


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("gleanery").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then uses the folder in the environment
    variable ``GLEANERY_SCRATCH_DIR``, or else one within Spark's warehouse folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not _is_local_master(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = (
            os.environ.get("GLEANERY_SCRATCH_DIR")
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet, which allows column pruning and gives accurate size statistics.

    Use this in iterative algorithms. A checkpoint inherits the optimizer's size estimate, and with joins
    in every iteration that estimate grows until planning takes longer than execution.
    """
    path = f"{get_checkpoint_dir(df.sparkSession)}/step-{uuid.uuid4().hex}"
    _INTERMEDIATE_PATHS.get([]).append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[list[str]]:
    """On exit, delete the directories that this thread wrote with ``materialize_parquet`` inside the block."""
    temp_dirs: list[str] = []
    token = _INTERMEDIATE_PATHS.set(temp_dirs)
    try:
        yield temp_dirs
    finally:
        _INTERMEDIATE_PATHS.reset(token)
        for temp_dir in temp_dirs:
            file_system, path = resolve_hadoop_path(spark, temp_dir)
            file_system.delete(path, True)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` as Parquet, then delete its intermediate Parquet outputs."""
    outer_dirs = _INTERMEDIATE_PATHS.get([])
    with temporary_steps(spark) as temp_dirs:
        result = materialize_parquet(compute())
        outer_dirs.append(temp_dirs.pop())
    return result


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``location``, as Spark would resolve it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count, ``rows``, is at most ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or the core count if it is unset in local mode.

    Pass this to ``repartition`` when the data is small but expensive to process. An explicit count
    stops adaptive query execution (AQE) from coalescing the partitions based on their size.
    """
    spark = df.sparkSession
    if _is_local_master(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size within a ``with`` block, since a Python worker holds several copies of each batch."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", PYTHON_BATCH_BYTES
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
