"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark can read."""

from __future__ import annotations

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """File metadata captured at listing time."""

    path: str
    size: int
    modified: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> set[str]:
    """Return the paths under ``base_dir`` that match a glob pattern, relative to that directory."""
    fs, hadoop_path = _resolve(spark, f"{base_dir}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = fs.globStatus(hadoop_path) or ()
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    }


def first_data_file(spark: SparkSession, path: str) -> DataFile | None:
    """Return the first data file found under ``path`` without listing the whole table, or None if there is none."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no table at {path}")
    iterators = [fs.listStatusIterator(hadoop_path)]
    while iterators:
        if not iterators[-1].hasNext():
            iterators.pop()
            continue
        status = iterators[-1].next()
        if status.getPath().getName().startswith(("_", ".")):
            continue
        if status.isFile():
            return DataFile(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
        iterators.append(fs.listStatusIterator(status.getPath()))
    return None


def make_temporary_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a randomly named directory that is deleted when the application exits."""
    path = f"{parent_dir}/scratch-{uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Callers must pass only directories they created during the current run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
