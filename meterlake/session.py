"""Spark session creation, configuration overrides and concurrent job execution."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8
MAX_TASK_BYTES = 16 * 2**20
MAX_TASK_ROWS = 1_000_000
MAX_OPEN_FILES = 48

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_PARTITION_SIZE_KEYS = (
    _MAX_PARTITION_BYTES_KEY,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Maps (session, config key) to the original value followed by each active override, oldest first.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if `cores` is given, otherwise on the spark-submit master.

    These settings do not affect results, so any other session can be used instead.
    """
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Iterative and streaming jobs repeat plans; these two settings keep generated code cached.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if cores is not None:
        conf |= {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            # Allow a file of a few megabytes to be split across all cores.
            "spark.sql.files.openCostInBytes": "256k",
        }
    conf |= settings or {}
    return SparkSession.builder.appName("meterlake").config(map=conf).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order.

    All jobs finish before the first error is raised, so no writes continue after the call.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a `with` block.

    Blocks in different threads may overlap and exit in any order. The most recent active override
    takes precedence, and the last block to exit restores the original value.
    """
    block = object()
    try:
        with _overrides_lock:
            for name, value in settings.items():
                value_stack = _overrides.setdefault(
                    (spark, name), {None: spark.conf.get(name, None)}
                )
                value_stack[block] = value
                spark.conf.set(name, value)
        yield
    finally:
        with _overrides_lock:
            for name in settings:
                _remove_override(spark, name, block)


def _remove_override(spark: SparkSession, name: str, block: object) -> None:
    value_stack = _overrides.get((spark, name), {})
    if block not in value_stack:
        return
    del value_stack[block]
    *earlier_values, value = value_stack.values()
    if not earlier_values:
        del _overrides[spark, name]
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)


def bounded_tasks(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Return a context manager that caps partition sizes for jobs shuffling up to `rows` rows.

    With mostly unique keys, an aggregation or sort task holds its entire input in memory, at ten
    times its Parquet size. Session settings that already produce smaller partitions are preserved.
    """
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), math.ceil(rows / MAX_TASK_ROWS)
    )
    size_conf = {
        name: str(min(_parse_bytes(spark.conf.get(name)), MAX_TASK_BYTES))
        for name in _PARTITION_SIZE_KEYS
    }
    return overridden(spark, size_conf | {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)})


def max_split_size_conf(spark: SparkSession, size: int) -> dict[str, str]:
    """Return the config that caps input splits at `size` bytes, or the session limit if lower."""
    return {
        _MAX_PARTITION_BYTES_KEY: str(
            min(_parse_bytes(spark.conf.get(_MAX_PARTITION_BYTES_KEY)), size)
        )
    }


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def can_use_concurrent_writers(num_partitions: int) -> bool:
    """Return whether `unsorted_writes` lets a task write this many partitions without sorting."""
    return num_partitions < MAX_OPEN_FILES


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables concurrent output writers for partitioned writes.

    Spark would otherwise sort each task's rows by partition first. Each writer buffers at most one
    row group in memory. A task that reaches `MAX_OPEN_FILES` partitions sorts its remaining rows.
    """
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
        "parquet.block.size": str(MAX_TASK_BYTES),
    }
    return overridden(spark, settings)
