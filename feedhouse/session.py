"""SparkSession setup with the configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration that Spark reads once at application startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2,000 partitions Spark reports only average block sizes, which prevents AQE from detecting skewed keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A warehouse run generates far more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Defaults that the cluster configuration or spark-submit can override.
_SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, making them several times slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from spark-submit.

    The settings only affect performance: every job returns the same result on an externally created session.
    """
    builder = SparkSession.builder.appName("feedhouse").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, _SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply defaults for config keys that are not already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
