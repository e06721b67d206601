"""Spark session setup for the CLI. Library functions work with any session they are given."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows compress well, so even a small shuffle partition is worth a task of its own.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default encoding, this supports predicate pushdown, so filters on run_at can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load compiles several hundred stages and expressions, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and the resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("macropanel")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
