"""Spark session settings that the jobs rely on."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These only take effect if set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every micro-batch checkpoints DataFrames, which would otherwise accumulate in the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates several hundred classes; the default cache size of 100 causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed sizes, and rows that share a hot key compress better than the rest.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join to avoid sorting both sides when one side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A small shuffle can write hundreds of date partitions, so keep enough tasks to use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Unlike the INT96 default, this type has min/max statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state holds one row per order, so it must not be limited by the JVM heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("cartlake").config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC to match the source timestamps, and apply defaults for unset settings."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in (PREFERRED_SETTINGS | _cluster_sizing_settings(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _cluster_sizing_settings(spark: SparkSession) -> dict[str, str]:
    num_cores = spark.sparkContext.defaultParallelism
    # Spark would otherwise start one listing task for each date partition of a fact table.
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(16, num_cores)
        )
    }
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # The default of 200 would leave most of a cluster idle. AQE coalesces small partitions afterwards.
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            max(200, 4 * num_cores)
        )
    return settings


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which every executor must be able to access.

    Uses `spark.checkpoint.dir`, which is required except in local mode, where a temporary directory is the fallback.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartlake-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent jobs concurrently, so small tables can use the cores that large ones leave idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(thread_name_prefix="cartlake") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
