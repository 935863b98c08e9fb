"""Spark session setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs that cannot change after the session starts.
STARTUP_CONFIG = {
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full refresh generates several hundred classes; the default cache keeps only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Applied only if not already set by the cluster or the caller.
SQL_DEFAULTS = {
    # Splitting skewed join partitions is worth an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The configs affect performance only, not results."""
    builder = SparkSession.builder.appName("marketloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONFIG, **(config or {})}).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default config that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
