"""Helpers for creating Spark sessions and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 8
ROWS_PER_TASK = 1_000_000

# With artifact isolation, each session has its own class loader and Python workers per executor, so
# it recompiles all generated code and leaves idle workers. This library has no artifacts to isolate.
_SHARED_EXECUTOR_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

# Rows of ids take about 20x more space in a hash table than in a file or a shuffle.
_SMALL_TASK_SETTINGS = {
    # Limit each task to four files, regardless of how well they compress.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A task that writes to few partitions keeps a file open for each instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

RECOMMENDED_SETTINGS = {
    **_SHARED_EXECUTOR_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every stored filter compiles a few classes, which would exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Ids compress so well that the default of 1 MB leaves most cores idle on small tenants.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A speculative copy of a delivery task would send its batches a second time.
    "spark.speculation": "false",
    # AQE regenerates the full plan description after every stage, which delays the next stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which affect speed but not results."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("musterline")
        .config(map=merged_settings)
        .getOrCreate()
    )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with its own temp views and the config of ``spark`` plus ``settings``."""
    session = spark.newSession()
    inherited_settings = {
        k: v for k, v in spark.conf.getAll.items() if spark.conf.isModifiable(k)
    }
    for name, value in {
        **inherited_settings,
        **_SHARED_EXECUTOR_SETTINGS,
        **settings,
    }.items():
        session.conf.set(name, value)
    return session


def create_small_task_session(spark: SparkSession, row_count: int = 0) -> SparkSession:
    """Create an isolated session that scales the number of tasks, not their size, with the data.

    Output files hold at most ``ROWS_PER_TASK`` rows, and a shuffle of ``row_count`` rows gets enough
    partitions to average no more than that per partition.
    """
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(default_partitions, ceil(row_count / ROWS_PER_TASK))
    sizing_settings = {
        "spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return create_isolated_session(spark, {**_SMALL_TASK_SETTINGS, **sizing_settings})


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return the resolved plan of ``df``, from another session, as a DataFrame in ``session``."""
    view_name = f"handover_{uuid4().hex}"
    # Dropping a view uncaches its plan, so add a no-op filter to make it differ from ``df``.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently under the caller's job group."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
