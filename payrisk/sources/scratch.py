"""Persist intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from payrisk.session import changed_settings
from payrisk.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoint_folder_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset.

    It then gets a new temporary folder, which is removed when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not current_dir or not files.is_same_path(
                spark, posixpath.dirname(current_dir), configured_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="payrisk-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputation in plans that read it several times."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def store(
    df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet to enable column pruning, predicate pushdown and accurate size statistics."""
    return _write_table(
        df, new_scratch_path(df.sparkSession, "table"), partition_by, compression
    )


@contextmanager
def temporary_tables(
    spark: SparkSession, compression: str | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``store``-like function that writes to a temporary directory, which is deleted on exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    try:
        yield lambda df: _write_table(
            df, f"{temp_dir}/{uuid.uuid4().hex[:12]}", codec=compression
        )
    finally:
        file_system, hadoop_path = files.resolve_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files when each query ends instead of waiting for garbage collection."""
    with changed_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        yield


def _write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select([f"`{name}`" for name in df.columns])
    )
