"""Small-file I/O and directory listing through the cluster's Hadoop FileSystem API."""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of the immediate subdirectories of `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return [
        f"{path}/{entry.getPath().getName()}"
        for entry in entries
        if entry.isDirectory()
    ]


def count_sequential_paths(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Count paths numbered consecutively from 1, using exponential search to avoid a listing."""

    def is_missing(number: int) -> bool:
        return not exists(spark, path_of(number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory without overwriting. Tolerates an identical concurrent rename."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, new_path)
    if not fs.exists(target):
        fs.rename(source, target)
    if fs.exists(source) or not fs.exists(target):
        raise OSError(f"{path} could not be renamed to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the full contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_or_create_text(spark: SparkSession, path: str, text: str) -> str:
    """Return the contents of a small text file, creating it with `text` if it does not exist."""
    if exists(spark, path):
        return read_text(spark, path)
    create_text(spark, path, text)
    return text


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under `parent` and delete it recursively on exit."""
    path = f"{parent.rstrip('/')}/spreadscout-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
