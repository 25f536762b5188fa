"""Session settings that tune the library, and a session builder with suitable defaults."""

import os
from datetime import datetime, timezone

from pyspark.sql import SparkSession

RUN_TIME_ENV_VAR = "TAPELOOM_RUN_TIME"
MIN_SLICE_ROWS = "spark.tapeloom.minSliceRows"
MAX_BROADCAST_BYTES = "spark.tapeloom.maxBroadcastBytes"


def default_run_time() -> datetime:
    """Return the ISO timestamp in ``TAPELOOM_RUN_TIME`` if a scheduler has set it, otherwise the current UTC time."""
    override = os.environ.get(RUN_TIME_ENV_VAR)
    return datetime.fromisoformat(override) if override else datetime.now(timezone.utc)


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count that justifies a separate task for a slice of a large group."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "16384"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 2**20)))


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a shuffle stage can be distributed across."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def build_session(app_name: str = "tapeloom") -> SparkSession:
    """Get or create a Spark session. The master and all resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
