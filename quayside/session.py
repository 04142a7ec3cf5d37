"""Spark session settings tuned for the library's jobs. They affect performance, not results."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# A task writing to at most this many folders keeps a file open for each instead of sorting rows.
MAX_OPEN_FILES_PER_TASK = 16

_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def enable_concurrent_writers(spark: SparkSession) -> SparkSession:
    """Enable concurrent output file writers, unless the session already sets a limit."""
    if spark.conf.get(_CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(_CONCURRENT_WRITERS_SETTING, MAX_OPEN_FILES_PER_TASK)
    return spark


def create_job_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session for an unattended job on any master. The Spark UI is off by default."""
    config = {"spark.ui.enabled": "false", **(settings or {})}
    return enable_concurrent_writers(
        SparkSession.builder.config(map=config).getOrCreate()
    )


def create_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. Failed tasks are retried, as on a cluster."""
    cores = cores or os.cpu_count() or 1
    defaults = {
        "spark.master": f"local[{cores},2]",
        "spark.app.name": "quayside",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # Capturing the Python call site costs several JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return create_job_session({**defaults, **(settings or {})})
