"""A SparkSession configured for the jobs of this library."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session time (timestamps are absolute
# instants), adaptive execution (runtime broadcast, partition coalescing and
# skew-join splitting) and the UI off for batch runs.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "millrace", **extra: str) -> SparkSession:
    """Create or get a session with :data:`JOB_SETTINGS` plus ``extra`` settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
