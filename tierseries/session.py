"""SparkSession creation and configuration helpers."""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Hourly readings and pages compress so well that even 512 KB justifies a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming jobs checkpoint small tables in every micro-batch, and these must not accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job has more plans than the default codegen cache holds. With artifact isolation, each
    # stream start would also get its own class loader and recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTING_LOCK = threading.RLock()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Override a Spark config within a block. A lock serializes threads, so it is always restored."""
    with _SETTING_LOCK:
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. Any other session also works, as results do not depend on config."""
    builder = SparkSession.builder.appName("tierseries")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
