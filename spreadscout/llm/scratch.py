"""Intermediate tables for operators that make multiple passes over a corpus."""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spreadscout.session import new_scratch_path, get_shared_dir
from spreadscout.sources import filesystem

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writes: Counter[SparkSession] = Counter()
_saved_cleanup_settings: dict[SparkSession, str] = {}
_lock = threading.Lock()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet table and return a DataFrame that reads from it.

    Unlike a checkpoint, a Parquet table supports column pruning. Upstream shuffle files are
    deleted immediately, so a job's peak disk usage is that of its largest step rather than the sum
    of all steps.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory, retaining the table as results read from it."""
    return write_table(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes temporary tables to the shared directory, deleted on exit."""
    with filesystem.temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        yield lambda rows: write_table(rows, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is session-wide, so the last concurrent write to finish restores the original value.
    """
    with _lock:
        _saved_cleanup_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        _active_writes[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_cleanup_settings.pop(spark))
