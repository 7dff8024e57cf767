"""File utilities for any storage Spark can access. They use the Hadoop FileSystem API, as PySpark has no equivalent."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths that the caller created."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The session catalog would resolve a relative path against the warehouse."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and directories directly under ``folder``."""
    fs, hadoop_path = _resolve(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_visible_entries(spark: SparkSession, folder: str) -> list[str]:
    """Like :func:`list_entries`, but skip names Spark treats as hidden. Return ``[]`` if ``folder`` does not exist."""
    names = list_entries(spark, folder) if exists(spark, folder) else []
    return [name for name in names if not name.startswith(("_", "."))]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    fs, temp_path = _resolve(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve(spark, path)[1]):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
