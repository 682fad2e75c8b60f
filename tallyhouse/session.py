"""Spark session configuration, shared cluster storage and concurrent job submission."""

from __future__ import annotations

import io
import math
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.storage import Location

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Applied to sessions created by this library.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and searches rerun the same plans. These two settings keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Applied to any session that runs a job. These settings do not affect results.
OPTIMIZER_CONFIG = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With few partitions, even a key with a third of all rows stays below the default factor of 5.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Also allow skew splitting and partition coalescing in cached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the optimizer defaults that jobs rely on, without overriding user-set values."""
    for key, value in OPTIMIZER_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffles_sized_for(rows: DataFrame, rows_per_task: int) -> Iterator[None]:
    """Temporarily scale the shuffle partition count to fit ``rows``, never reducing it.

    Adaptive query execution coalesces small aggregation partitions but never splits large ones.
    """
    spark = rows.sparkSession
    config_key = "spark.sql.shuffle.partitions"
    num_partitions = max(
        int(spark.conf.get(config_key)), math.ceil(rows.count() / rows_per_task)
    )
    with session_settings(spark, {config_key: str(num_partitions)}):
        yield


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    It must be configured on a cluster. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster when work is evenly distributed."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is not installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        entries = [(__package__, resources.files(__package__))]
        for name, entry in entries:
            if entry.is_dir():
                entries.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    archive_dir = (Location(spark, get_shared_dir(spark)) / "tallyhouse").new_child(
        "library"
    )
    archive_path = (archive_dir / f"{archive_dir.name}.zip").absolute()
    archive_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.path)
    _contexts_with_library.add(spark.sparkContext)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so all later actions see the same data."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, now: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed.

    Set ``now`` to materialize the cache eagerly, so concurrent jobs do not each compute the data.
    """
    if rows.is_cached:
        yield rows
        return
    try:
        rows.persist()
        if now:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def side_by_side(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], parallelism: int = 8
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(parallelism) as pool:
        # Each job inherits its own copy of this thread's job group and other local properties.
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
