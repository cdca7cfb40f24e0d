"""Path utilities for Hadoop-compatible file systems: local, HDFS or an object store."""

from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join(
        [str(base_path).rstrip("/"), *(segment.strip("/") for segment in segments)]
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of ``path`` as it appears in Spark file metadata."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, qualified_path = _get_fs_and_path(
        spark, fs.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, since PySpark has no file system API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
