"""SparkSession setup for the CLI. All jobs also accept a user-supplied session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Default config for a new application; ``settings`` can override it.
STARTUP_DEFAULTS = {
    # These jobs run unattended and do not need the Spark UI.
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "tidystay", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and the cluster config take precedence over ``SQL_DEFAULTS``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
