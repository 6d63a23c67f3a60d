"""Read-only path utilities for any Hadoop file system accessible to the Spark session."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the location's absolute path, without scheme or host."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().getPath()


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, with scheme and host, so it resolves the same way on every node."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder doesn't exist."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files in a folder, including subfolders."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")
