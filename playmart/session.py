"""SparkSession defaults and concurrent execution of independent Spark actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# These only affect performance and log noise. Results never depend on a session setting.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Lets one task write both valid and quarantined rows without sorting by output partition.
    OPEN_FILES_SETTING: "4",
    # Every load and micro-batch runs the same plans. Cache their generated code and share one
    # class loader across all sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Per-session reference count of writes that rely on the `unsorted_writes` config override.
_UNSORTED_WRITES: Counter[int] = Counter()
_SETTING_LOCK = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("playmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless they are already enabled.

    Without them, Spark sorts and spills each task's rows by output partition, even if there is only
    one. Contexts may overlap across threads; the last one to exit restores the setting.
    """
    session_key = spark._jsparkSession.hashCode()
    with _SETTING_LOCK:
        if (
            uses_override := _UNSORTED_WRITES[session_key] > 0
            or spark.conf.get(OPEN_FILES_SETTING) == "0"
        ):
            _UNSORTED_WRITES[session_key] += 1
            spark.conf.set(OPEN_FILES_SETTING, RECOMMENDED_SETTINGS[OPEN_FILES_SETTING])
    try:
        yield
    finally:
        if uses_override:
            with _SETTING_LOCK:
                _UNSORTED_WRITES[session_key] -= 1
                if not _UNSORTED_WRITES[session_key]:
                    del _UNSORTED_WRITES[session_key]
                    spark.conf.set(OPEN_FILES_SETTING, "0")


def create_count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown enabled, so row counts come from Parquet footers.

    Only the DataSource V2 Parquet reader supports this, and only for files read by path.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    # Otherwise a single task aggregates the counts of all unioned tables, with one hash map each.
    session.conf.set("spark.sql.unionOutputPartitioning", "false")
    return session


def run_together(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks don't leave cores idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
