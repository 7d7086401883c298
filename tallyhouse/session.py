"""Helpers for configuring a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load runs several hundred distinct generated classes; the default cache of 100 recompiles them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Each task sorts its entire input to deduplicate row images, which takes about ten times the file size in memory.
BYTES_PER_SCAN_TASK = "16m"
# Joined rows are even wider, so allocate one shuffle partition per this many bytes of the largest extract.
BYTES_PER_SHUFFLE_TASK = 8 << 20
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_sizing_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. None of the settings affect results."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Cap the partition size of subsequent file scans, unless the session already sets a limit."""
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", BYTES_PER_SCAN_TASK)


def shuffle_partitions_for_size(file_bytes: int) -> int:
    """Return the number of shuffle partitions needed for a table of the given size."""
    return file_bytes // BYTES_PER_SHUFFLE_TASK


def configure_shuffle_partitions(spark: SparkSession, file_bytes: int) -> None:
    """Ensure that subsequent shuffles have enough partitions for a table of the given size.

    By default, adaptive execution coalesces partitions up to 64 MB compressed, which is millions of rows to sort or
    group. The advisory size is therefore set to ``BYTES_PER_SHUFFLE_TASK``, unless the session already sets one.
    """
    with _sizing_lock:
        if spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None) is None:
            spark.conf.set(ADVISORY_PARTITION_SIZE_KEY, BYTES_PER_SHUFFLE_TASK)
        current_partitions = spark.conf.get(
            INITIAL_PARTITIONS_KEY, None
        ) or spark.conf.get("spark.sql.shuffle.partitions")
        if (required_partitions := shuffle_partitions_for_size(file_bytes)) > int(
            current_partitions
        ):
            spark.conf.set(INITIAL_PARTITIONS_KEY, required_partitions)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so the caller can clean up safely.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
