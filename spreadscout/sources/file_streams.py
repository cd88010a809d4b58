"""Structured Streaming file sources, configured so that no file is skipped."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from spreadscout.sources import filesystem

_BATCH_SIZE_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30}


def create_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that accepts late files and splits a large backlog into micro-batches."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else _BATCH_SIZE_OPTIONS
    )
    # By default Spark skips files more than a week older than the newest one it has seen.
    return spark.readStream.schema(schema).options(maxFileAge="36500d", **rate_limit)


def parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    """Stream Parquet rows from `path`, which may be a directory, a single file or not exist yet."""
    # Spark only discovers partition columns under a plain path, not a glob.
    source = path if filesystem.is_dir(spark, path) else to_literal_glob(path)
    return (
        create_stream_reader(spark, schema, files_per_batch)
        .parquet(source)
        .select(*schema.names)
    )


def to_literal_glob(path: str) -> str:
    """Return a glob that matches only `path`. Unlike a plain path, it need not exist yet."""
    parent, name = posixpath.split(path)
    return f"{parent}/{{{name}}}"
