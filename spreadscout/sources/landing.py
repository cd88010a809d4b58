"""The landing area, where downloaders write raw files.

A feed is stored as loose (individual) files in its directory, packed into a Parquet table with one
row per file, or as a mix of both. The packed format scales to millions of small files. Both are
read as `schemas.FILES` plus `n_bytes` (the body size) and `is_packed`.

Spark reads the loose files, but skips those that are empty or whose names start with an
underscore, so the executors read these through PyArrow. Only names starting with a dot are
ignored, since they are checksums or in-progress writes.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscout import schemas
from spreadscout.functions.times import from_epoch_micros, timestamp_ntz_literal
from spreadscout.operators.skew import lookup_join
from spreadscout.session import create_empty_df
from spreadscout.sources import file_streams, filesystem
from spreadscout.sources.layouts import Layout

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class Landing:
    """Reads and writes the landed files under `root`. A feed with no files reads as empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(spark, str(root)).rstrip("/")
        self._uri = quote(self.root.replace("s3a://", "s3://"), safe=":/@")

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing landing area, so a mistyped path raises instead of reading as empty."""
        if not filesystem.exists(spark, str(root)):
            raise FileNotFoundError(f"There is no landing area at {root}")
        return cls(spark, root)

    def files(self, layout: Layout, paths: Sequence[str] | None = None) -> DataFrame:
        """Return one row per landed file of a feed, optionally filtered to `paths`.

        Bodies are read only if used. A file that is both packed and loose is deduplicated to the
        newer copy, with ties going to the packed one.
        """
        path_filter = (
            F.lit(True) if paths is None else F.col("file_path").isin(list(paths))
        )
        source_dfs = []
        if filesystem.exists(self.spark, self._table(layout)):
            packed = self.spark.read.schema(schemas.FILES).parquet(self._table(layout))
            source_dfs.append(_mark_as_packed(packed).filter(path_filter))
        if filesystem.exists(self.spark, folder := self._folder(layout)):
            scan = self.spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
            source_dfs.append(
                self._as_loose(scan).union(self.overlooked(layout)).filter(path_filter)
            )
        if len(source_dfs) < 2:
            return source_dfs[0] if source_dfs else self._no_files()
        files = DataFrame.union(*source_dfs)
        outdated = (
            files.groupBy("file_path")
            .agg(
                F.min(capture_sort_key())["is_packed"].alias("is_packed"),
                F.count("*").alias("n"),
            )
            .filter(F.col("n") > 1)
            .drop("n")
        )
        return lookup_join(files, outdated, outdated.columns, "left_anti").select(
            *files.columns
        )

    def stream(self, layout: Layout, files_per_batch: int | None = None) -> DataFrame:
        """Stream a feed's packed and loose files, excluding those returned by `overlooked`.

        Spark reads each path once, so every capture must land at a unique path or in a new file
        of the packed table. A file that is both packed and loose is emitted twice.
        """
        table_path = self._table(layout)
        packed = file_streams.parquet(
            self.spark, table_path, schemas.FILES, files_per_batch
        )
        loose = file_streams.create_stream_reader(
            self.spark, _BINARY_FILE_SCHEMA, files_per_batch
        ).load(
            file_streams.to_literal_glob(self._folder(layout)),
            "binaryFile",
            recursiveFileLookup=True,
        )
        return _mark_as_packed(packed).union(self._as_loose(loose))

    def overlooked(self, layout: Layout) -> DataFrame:
        """Read the loose files that Spark's file sources skip, listing subfolders in parallel."""
        if not filesystem.exists(self.spark, self._folder(layout)):
            return self._no_files()
        uri, feed_folder = self._uri, layout.folder

        # Nested functions are pickled by value, so executors don't need to import this package.
        def list_folders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, base_path = fs.FileSystem.from_uri(uri)
            entries = arrow_fs.get_file_info(
                fs.FileSelector(f"{base_path}/{feed_folder}")
            )
            subfolders = [
                f"{feed_folder}/{entry.base_name}"
                for entry in entries
                if not entry.is_file
            ]
            yield pa.record_batch({"folder": [feed_folder, *subfolders]})

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, base_path = fs.FileSystem.from_uri(uri)
            for folder in (
                name for batch in batches for name in batch["folder"].to_pylist()
            ):
                selector = fs.FileSelector(
                    f"{base_path}/{folder}", True, recursive=folder != feed_folder
                )
                for entry in arrow_fs.get_file_info(selector):
                    path = entry.path.removeprefix(f"{base_path}/")
                    if (
                        entry.is_file
                        and "/." not in path
                        and (not entry.size or "/_" in path)
                    ):
                        with arrow_fs.open_input_file(entry.path) as stream:
                            record = {
                                "path": path,
                                "time": entry.mtime_ns,
                                "content": stream.read(),
                            }
                        yield pa.RecordBatch.from_pylist([record])

        return (
            self.spark.range(1, numPartitions=1)
            .mapInArrow(list_folders, "folder string")
            .repartition(self.spark.sparkContext.defaultParallelism, "folder")
            .mapInArrow(read_files, "path string, time long, content binary")
            .select(
                F.col("path").alias("file_path"),
                from_epoch_micros(F.expr("time div 1000000 * 1000")).alias(
                    "modified_at"
                ),
                F.col("content").cast("string").alias("body"),
                F.octet_length("content").cast("long").alias("n_bytes"),
                F.lit(False).alias("is_packed"),
            )
        )

    def write(self, documents: DataFrame) -> None:
        """Write each `body` to its `file_path` from the executors, skipping existing files.

        Feeds are identified by file name, which Spark's writers cannot control. Each file is
        written to a hidden temporary path and then renamed, so readers never see a partial file.
        """
        uri = self._uri

        # Nested functions are pickled by value, so executors don't need to import this package.
        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, base_path = fs.FileSystem.from_uri(uri)
            for batch in batches:
                for document in batch.to_pylist():
                    target = f"{base_path}/{document['file_path']}"
                    if arrow_fs.get_file_info(target).type != fs.FileType.NotFound:
                        continue
                    folder = posixpath.dirname(target)
                    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
                    arrow_fs.create_dir(folder)
                    with arrow_fs.open_output_stream(temp_path) as stream:
                        stream.write(document["body"].encode())
                    arrow_fs.move(temp_path, target)
                yield batch.select(["file_path"])

        documents.select("file_path", "body").mapInArrow(
            write_files, "file_path string"
        ).count()

    def _folder(self, layout: Layout) -> str:
        return f"{self.root}/{layout.folder}"

    def _table(self, layout: Layout) -> str:
        return f"{self.root}/{layout.name}.parquet"

    def _no_files(self) -> DataFrame:
        return _mark_as_packed(create_empty_df(self.spark, schemas.FILES))

    def _as_loose(self, scan: DataFrame) -> DataFrame:
        files = scan.select(
            self._relative(F.col("_metadata.file_path")).alias("file_path"),
            from_epoch_micros(F.unix_micros("modificationTime")).alias("modified_at"),
            F.col("content").cast("string").alias("body"),
            F.col("length").alias("n_bytes"),
            F.lit(False).alias("is_packed"),
        )
        # Spark does read some underscore-prefixed names, like `_a=b`. Drop them to avoid duplicates.
        return files.filter(~F.col("file_path").contains("/_") & (F.col("n_bytes") > 0))

    def _relative(self, uri: Column) -> Column:
        """Convert a URI to a root-relative path, allowing any number of slashes after the scheme."""
        root_depth = len([part for part in self.root.split("/") if part])
        relative_path = F.regexp_replace(uri, rf"^(?:[^/]+/+){{{root_depth}}}", "")
        return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def capture_sort_key() -> Column:
    """Return the sort key for a path's captures, in whole seconds as packing may round times."""
    epoch_seconds = (
        F.col("modified_at") - timestamp_ntz_literal(datetime(1970, 1, 1))
    ).cast("long")
    return F.struct(F.zeroifnull(epoch_seconds).alias("second"), "is_packed")


def _mark_as_packed(files: DataFrame) -> DataFrame:
    size = F.zeroifnull(F.octet_length("body")).cast("long")
    return files.withColumns({"n_bytes": size, "is_packed": F.lit(True)})
