"""Hadoop FileSystem helpers for small-file I/O and directory listings."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMMIT_MARKER = "_SUCCESS"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/{_COMMIT_MARKER}")


def glob_relative_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, relative to ``base_dir``."""
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", base_dir)
    fs, glob_path = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    depth = pattern.count("/") + 1
    return ["/".join(path.split("/")[-depth:]) for path in matches]


def list_committed_subdirs(spark: SparkSession, base_dir: str) -> list[str]:
    """List the names of the subdirectories that have a ``_SUCCESS`` marker."""
    return [
        path.split("/")[0]
        for path in glob_relative_paths(spark, base_dir, f"*/{_COMMIT_MARKER}")
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 text file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
