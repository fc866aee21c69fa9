"""SparkSession builder with the recommended configuration for this library.

The library works with any session and never modifies its configuration. This builder is for the
CLI, the tests and callers without an existing session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
}
LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Allows row groups to be read in parallel even for files of only a few megabytes.
    "spark.sql.files.openCostInBytes": "64k",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` threads, or on the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("lodgelens").config(map=SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
