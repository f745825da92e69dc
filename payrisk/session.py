"""SparkSession creation, shuffle partition sizing, and concurrent execution of independent Spark actions."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Refits and micro-batches repeat the same query plans, whose generated code overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MERGED_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Target input size per task for large tables. Sorting needs about ten times the compressed size in memory.
SHUFFLE_TASK_ROWS = 500_000
SHUFFLE_TASK_BYTES = 16 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which are optional and don't affect results."""
    builder = SparkSession.builder.appName("payrisk").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def shuffles_sized_for(*dfs: DataFrame) -> Iterator[None]:
    """Temporarily scale the shuffle partition count to the largest DataFrame to keep per-task memory bounded.

    Adaptive query execution coalesces small partitions but never splits window partitions, so the initial count must
    be high enough. If it already is, the session is unchanged; otherwise its settings are restored on exit.
    """
    conf = dfs[0].sparkSession.conf
    min_partitions = math.ceil(max(df.count() for df in dfs) / SHUFFLE_TASK_ROWS)
    has_enough_partitions = min_partitions <= int(
        conf.get(INITIAL_PARTITIONS, None) or conf.get("spark.sql.shuffle.partitions")
    )
    overrides = (
        {}
        if has_enough_partitions
        else {
            INITIAL_PARTITIONS: min_partitions,
            MERGED_PARTITION_BYTES: SHUFFLE_TASK_BYTES,
        }
    )
    with changed_settings(dfs[0].sparkSession, overrides):
        yield


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    conf = spark.conf
    original_settings = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent actions concurrently so that short stages can use otherwise idle executors."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
