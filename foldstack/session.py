"""SparkSession configuration tuned for this library. Jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults that jobs also apply to externally created sessions, unless the caller has already set them.
RUNTIME_DEFAULTS = {
    # Wide tables produce generated methods above this size, which the JVM will not JIT-compile. With this
    # limit, Spark falls back from whole-stage codegen to smaller methods for those stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

SETTINGS = RUNTIME_DEFAULTS | {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One pass over the feature matrix generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("foldstack").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply any ``RUNTIME_DEFAULTS`` that are not already set. These settings do not affect results."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
