"""Spark session setup, and helpers for the shared directory, caching, tuning and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Lets a window keep one zone's series, up to seven years of hourly rows, in the in-memory buffer.
WINDOW_BUFFER_CONFIG = {"spark.sql.windowExec.buffer.in.memory.threshold": "65536"}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    **WINDOW_BUFFER_CONFIG,
    # Jobs share their initial stages, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column takes longer than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# With any lower limit, Spark recomputes the Arrow batch size after every row. The row limit is enough for narrow rows.
NARROW_ROW_ARROW_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any user-provided session, in any time zone."""
    builder = SparkSession.builder.appName("curbcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="curbcast-"))
    return configured_dir or sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this Spark application's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/curbcast/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_application_dir(spark)}/run-{uuid.uuid4().hex[:12]}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so a lost executor's partitions are recomputed."""
    with tuned(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is compute-heavy relative to its input size."""
    aqe_initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        aqe_initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_small_split_config(spark: SparkSession) -> dict[str, str]:
    """Return settings for several scan tasks per core, since equal-sized splits can have skewed row counts."""
    return {
        "spark.sql.files.minPartitionNum": str(
            4 * spark.sparkContext.defaultParallelism
        )
    }


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply performance settings, skipping any that are already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
