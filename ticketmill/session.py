"""SparkSession configuration. The library also works with any caller-provided session."""

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import ticketmill

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Speculative execution would duplicate billable model calls.
    "spark.speculation": "false",
    # Capturing the call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterative jobs reuse plans whose generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders force each stream to recompile those classes. Safe to disable: no job adds artifacts.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(job_name: str) -> SparkSession.Builder:
    """Return a builder with the library's Spark config, leaving master and resource settings to `spark-submit`."""
    return SparkSession.builder.appName(f"ticketmill {job_name}").config(
        map=_SPARK_CONF
    )


def register_pickle_by_value() -> None:
    """Serialize library code by value with each task so executors don't need the package installed.

    Everything a task's closure references is serialized, so it should reference only small helpers.
    """
    cloudpickle.register_pickle_by_value(ticketmill)
