"""Spark session setup and the shared working directory for intermediate data."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single snapshot build generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_STREAM_START_LOCK = threading.Lock()
_FOLDER_INIT_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("macroloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting, a session on one machine uses a temporary folder that lasts as long as this process.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        with _FOLDER_INIT_LOCK:
            root = _get_temp_root().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply streaming settings within this block and restore the session on exit. Queries copy the settings at start.

    The streams accept arbitrarily late data, so their state outgrows memory. It is stored on disk in RocksDB unless the
    session already configures a state store provider. In local mode, shuffle partitions are capped at the core count,
    since each partition's state store writes files in every micro-batch.
    """
    with _STREAM_START_LOCK:
        overrides = (
            {}
            if spark.conf.get(STATE_STORE_PROVIDER_CONF, None)
            else {STATE_STORE_PROVIDER_CONF: ROCKSDB_STATE_STORE_PROVIDER}
        )
        cores = spark.sparkContext.defaultParallelism
        if (
            is_local_mode(spark)
            and int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)) > cores
        ):
            overrides[SHUFFLE_PARTITIONS_CONF] = str(cores)
        original_settings = {name: spark.conf.get(name, None) for name in overrides}
        try:
            _apply_settings(spark, overrides)
            yield
        finally:
            _apply_settings(spark, original_settings)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, executing tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@cache
def _get_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="macroloom-", ignore_cleanup_errors=True)
