"""Spark session setup, shared scratch storage and concurrent job execution."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if it adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load runs hundreds of similar stages, so the default codegen cache of 100 classes causes repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_temporary_scratch: ContextVar[str | None] = ContextVar(
    "temporary_scratch", default=None
)
_checkpoint_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when Python ends.
    """
    sc = spark.sparkContext
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return f"{configured_dir.rstrip('/')}/{sc.applicationId}"
    with _checkpoint_folder_lock:
        if sc.getCheckpointDir() is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="tillhouse-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            sc.setCheckpointDir(temp_dir.name)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared scratch storage."""
    return f"{_temporary_scratch.get() or checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch files to a temporary folder that is deleted when the block exits.

    DataFrames materialised inside the block cannot be read after it exits.
    """
    with Folder(spark, checkpoint_folder(spark)).temporary_subfolder() as location:
        token = _temporary_scratch.set(location)
        try:
            yield
        finally:
            _temporary_scratch.reset(token)


def materialise(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so executor loss cannot change the result.

    Unlike a checkpoint, the Parquet copy gives the planner accurate size statistics and supports column pruning.
    """
    location = scratch_folder(rows.sparkSession, "rows")
    rows.write.partitionBy(*partition_by).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``rows`` is within the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle.

    Waits for all steps to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
