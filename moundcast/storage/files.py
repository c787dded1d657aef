"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark writes this file to an output folder once every task of the write has been committed.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local OS path for ``location``, or None if it is only accessible through Hadoop."""
    file_system, path = _resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by someone else")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    copy_args = (
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def to_relative_path(spark: SparkSession, folder: str, location: str) -> Column:
    """Make the full paths in column ``location`` relative to ``folder``, which must contain them."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    root = file_system.makeQualified(path).toUri().getPath()
    return F.substr(
        F.regexp_replace(location, "^[^/]*(//[^/]*)?", ""), F.lit(len(root) + 2)
    )


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of every file in a scan's file index, without moving the list out of the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toList()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    path = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    return DataFrame(uri_dataset.toDF(), spark).select(path.alias("path"))


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths of the files and folders that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


class TemporaryFolder:
    """A uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        if self._file_system.exists(self._path) or not self._file_system.mkdirs(
            self._path
        ):
            raise OSError(f"Cannot create a new folder at {self.location}")
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
