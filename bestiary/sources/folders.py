"""Helpers for Hadoop file system paths and immutable, versioned output directories."""

from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "/_SUCCESS"


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so it resolves the same way everywhere."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def path_exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def make_temporary_folder(
    spark: SparkSession, parent: str, exit_stack: ExitStack | None
) -> str:
    """Create a temporary directory under ``parent``.

    Only this directory is deleted, when ``exit_stack`` closes or otherwise on application exit.
    """
    temp_dir = f"{parent}/bestiary-temporary-{uuid4().hex}"
    file_system, path = _resolve_path(spark, temp_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if exit_stack is not None:
        exit_stack.callback(file_system.cancelDeleteOnExit, path)
        exit_stack.callback(file_system.delete, path, True)
    return temp_dir


def list_committed_versions(spark: SparkSession, parent: str) -> list[str]:
    """List the version directories under ``parent`` with a ``_SUCCESS`` marker, oldest first."""
    markers = glob_paths(spark, f"{parent}/[0-9]*{_SUCCESS_MARKER}")
    return [marker.removesuffix(_SUCCESS_MARKER) for marker in markers]


def parse_version_number(version_path: str) -> int:
    return int(version_path.rpartition("/")[2].partition("-")[0])


def next_version_path(parent: str, committed_paths: list[str], suffix: str = "") -> str:
    """Return a path that sorts after ``committed_paths`` and won't collide with aborted writes."""
    version = parse_version_number(committed_paths[-1]) + 1 if committed_paths else 1
    return f"{parent}/{version:09d}-{uuid4().hex[:8]}{suffix}"


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits a ``_SUCCESS`` marker even if the cluster config disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
