"""Build a Spark session with the project's default configuration and run concurrent jobs on it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Incremental and streaming jobs repeatedly plan the same few dozen steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables partitioned by month have only dozens of directories; listing them on the driver is faster than a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tierlake",
    master: str | None = None,
    extra_config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``extra_config`` overrides the defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONFIG, **(extra_config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently so small ones do not leave the cluster idle, and wait for all results."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
