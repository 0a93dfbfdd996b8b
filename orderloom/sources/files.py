"""Hadoop FileSystem helpers for small files and directories on any storage that Spark can access."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, for use by other applications."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, path = _resolve_path(spark, pattern)
    return len(fs.globStatus(path) or ())


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
    fs, path = _resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    location = f"{parent.rstrip('/')}/orderloom-{uuid.uuid4().hex}"
    fs, path = _resolve_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location
