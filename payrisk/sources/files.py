"""Path utilities for Hadoop-compatible file systems."""

from pyspark.sql import SparkSession

SPARK_OUTPUT_GLOB = "{part-*,_*,.*}"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths, such as a relative and an absolute one, are equal once fully qualified."""
    return qualify_path(spark, path) == qualify_path(spark, other_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def check_safe_to_overwrite(
    spark: SparkSession, path: str, own_entries: str = SPARK_OUTPUT_GLOB
) -> None:
    """Raise if the path exists and is not a directory containing only previous, possibly partial, output."""
    file_system, hadoop_path = resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        output_entries = (
            file_system.globStatus(resolve_path(spark, f"{path}/{own_entries}")[1])
            or []
        )
        if len(output_entries) < len(file_system.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{path} holds something other than an earlier output, so it is not replaced"
            )
