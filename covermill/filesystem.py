"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file rather than a directory or glob pattern."""
    fs, path = _resolve_path(spark, location)
    return fs.isFile(path)


def _fetch_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Fetch the paths of a ``FileStatus`` array in bulk to avoid one JVM call per entry."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, if it exists, excluding those Spark hides, such as marker files."""
    fs, path = _resolve_path(spark, directory)
    entries = _fetch_paths(spark, fs.listStatus(path)) if fs.exists(path) else []
    return [
        name
        for entry in entries
        if not (name := entry.rpartition("/")[2]).startswith(("_", "."))
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(path)
    return [] if statuses is None else _fetch_paths(spark, statuses)


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


def has_data(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory contains anything besides marker files and temporary files from a failed write."""
    return any(list_names(spark, directory))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, path = _resolve_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small metadata file."""
    write_bytes(spark, location, text.encode())


def read_metadata_file(spark: SparkSession, location: str) -> str | None:
    """Read a small metadata file. Return None if it is missing or empty, e.g. after an interrupted write."""
    fs, path = _resolve_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode() or None
    finally:
        stream.close()


class TemporaryFolder:
    """A randomly named temporary directory under ``parent``, deleted on application exit unless removed earlier.

    The library never directly deletes anything outside these directories.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/scratch_{uuid.uuid4().hex}"
        self._system, self._path = _resolve_path(spark, self.location)
        if not self._system.mkdirs(self._path):
            raise OSError(f"cannot create {self.location}")
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
