"""SparkSession builders for CLI and local use, plus helpers for running jobs within a session."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every Column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Pre-size JVM memory for generated classes and short-lived rows to avoid the GC cycles needed to grow it.
_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:NewSize=1g"


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; master and sizing come from spark-submit."""
    builder = SparkSession.builder.appName("tallymill")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
            # In local mode, a per-session class loader only makes Spark compile every plan twice.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": str(cores),
            **(settings or {}),
        }
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    This lets the short final stages of one job overlap with the scans of another.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
