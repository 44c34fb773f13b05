"""Default Spark configuration for the jobs, and the session builder used by the CLI."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Batches are cached only briefly, and compressing one takes longer than reading it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce small partitions of cached batches too, to avoid writing small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Late rows are never dropped, so streaming state is unbounded: keep it on disk in RocksDB,
    # checkpoint only the changelog, and skip the extra lookup per key for the row count metric.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Services rebuild the plan for every batch, which is slow if each column captures a call site.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single vault batch generates more classes than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_settings_lock = threading.Lock()


def build_session(
    app_name: str = "martline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``settings`` and spark-submit configuration override ``JOB_SETTINGS``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _unset_job_settings(spark).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def job_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``JOB_SETTINGS`` that are not already set on the session.

    Streams and caches created inside the context copy these settings and keep them after it exits.
    """
    with _settings_lock, configured(spark, _unset_job_settings(spark)):
        yield


def _unset_job_settings(spark: SparkSession) -> dict[str, str]:
    return {
        key: value
        for key, value in JOB_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
