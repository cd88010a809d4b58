"""Versioned Parquet tables with atomic, idempotent writes.

Spark's `overwrite` and `append` modes provide neither guarantee on plain files. Instead, each write
goes to a new directory and is committed by a small versioned manifest listing the table's
directories. Data is never deleted. Concurrent writers are not supported.

A directory is named `draft-*` until its manifest exists, then renamed to `added-*` or `data-*`.
This lets Spark's file stream source follow appends without seeing staged data or overwrites.
"""

import json
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadscout.session import create_empty_df
from spreadscout.sources import file_streams, filesystem


class Commit(NamedTuple):
    """An idempotency key identifying a write by its `writer` and `sequence` number."""

    writer: str
    sequence: int = 0


class Partitioning(NamedTuple):
    """A partition column derived from a SQL `expression` and stored only in directory names."""

    column: str
    expression: str


class StagedWrite(NamedTuple):
    """Data that has been written but not yet committed to a table."""

    folder: str
    schema: StructType

    def without(self, column: str) -> Self:
        """Return a copy with `column` dropped from the schema. It remains in the data files."""
        remaining_fields = [f for f in self.schema if f.name != column]
        return self._replace(schema=StructType(remaining_fields))


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table after `number` writes."""

    number: int
    folders: tuple[str, ...]
    schema: StructType | None
    commits: Mapping[str, int] = field(default_factory=dict)

    def includes(self, commit: Commit | None) -> bool:
        """Return whether `commit` has already been applied."""
        return (
            commit is not None
            and self.commits.get(commit.writer, -1) >= commit.sequence
        )

    def after(
        self, folders: Sequence[str], schema: StructType, commit: Commit | None
    ) -> Self:
        """Build the next table version."""
        commits = {**self.commits, **dict([commit] if commit else [])}
        return type(self)(self.number + 1, tuple(folders), schema, commits)

    def to_json(self, base_path: str) -> str:
        """Serialize to JSON, keeping paths under `base_path` relative so the table can be moved."""
        folders = [folder.removeprefix(f"{base_path}/") for folder in self.folders]
        return json.dumps(
            {
                "folders": folders,
                "schema": self.schema.jsonValue(),
                "commits": self.commits,
            }
        )

    @classmethod
    def from_json(cls, number: int, text: str, base_path: str) -> Self:
        """Deserialize a manifest produced by `to_json`."""
        manifest = json.loads(text)
        folders = (
            name if ":/" in name else f"{base_path}/{name}"
            for name in manifest["folders"]
        )
        schema = StructType.fromJson(manifest["schema"])
        return cls(number, tuple(folders), schema, manifest["commits"])


class Table:
    """A Parquet table stored under `path`.

    Until the first write, reads fall back to `origin`, or else to plain Parquet data at
    `<path>.parquet`. Both are read in place. With neither, the table is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        origin: Self | None = None,
        partitioning: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.partitioning = partitioning
        self._schema = schema
        self._origin = origin

    def version(self, number: int | None = None) -> TableVersion:
        """Return version `number` of the table, defaulting to the latest."""
        number = self._count_manifests() if number is None else number
        if number == 0:
            return self._initial_version()
        manifest = filesystem.read_text(self.spark, self._manifest_path(number))
        version = TableVersion.from_json(number, manifest, self.path)
        self._rename_draft(version)
        return version

    def exists(self) -> bool:
        """Return whether the table has been written, even if it has no rows."""
        version = self.version()
        return bool(version.number or version.folders)

    def read(self, since: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the current rows, or of only those appended after `since`."""
        version = self.version()
        seen_folders = set(since.folders if since else ())
        folders = tuple(
            folder for folder in version.folders if folder not in seen_folders
        )
        return self.read_version(replace(version, folders=folders))

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read the table as of `version`."""
        return self.read_partitioned(version).select(*version.schema.names)

    def read_partitioned(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table including its partition column, to allow partition pruning."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        columns = version.schema.names
        spec = self.partitioning
        partition_cols = [F.expr(spec.expression).alias(spec.column)] if spec else []
        empty_df = create_empty_df(self.spark, version.schema).select(
            "*", *partition_cols
        )
        # Plain Parquet data may be Hive-partitioned, so scan it with partition discovery.
        plain_paths = [path for path in version.folders if path.endswith(".parquet")]
        partitioned_paths = [
            path for path in version.folders if spec and f"-by-{spec.column}" in path
        ]
        read_parquet = self.spark.read.schema(version.schema).parquet
        scans = [read_parquet(path) for path in plain_paths]
        if other_paths := [
            path
            for path in version.folders
            if path not in {*plain_paths, *partitioned_paths}
        ]:
            scans.append(read_parquet(*other_paths, recursiveFileLookup=True))
        scans = [scan.select(*columns, *partition_cols) for scan in scans]
        scans += [
            self._discover(list(paths), empty_df.schema)
            for _, paths in groupby(partitioned_paths, _get_source_table_path)
        ]
        return reduce(DataFrame.union, scans or [empty_df])

    def stream(
        self, start_version: int, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the rows of `start_version` and of all subsequent appends.

        Later `replace` calls, such as compactions, are ignored. A stream resuming from its
        checkpoint must use the same `start_version`.
        """
        version = self.version(start_version)
        append_paths = [
            path for path in version.folders if path.startswith(f"{self.path}/added-")
        ]
        base_paths = [path for path in version.folders if path not in append_paths]
        if start_version == 0 and self._origin is None:
            base_paths = [f"{self.path}.parquet"]
        scans = [
            file_streams.parquet(self.spark, path, version.schema, files_per_batch)
            for path in base_paths
        ]
        appends = file_streams.create_stream_reader(
            self.spark, version.schema, files_per_batch
        ).parquet(f"{self.path}/added-*", recursiveFileLookup=True)
        append_version = F.regexp_extract(
            "_metadata.file_path", r".*/added-(\d+)-", 1
        ).try_cast("long")
        scans.append(appends.filter(append_version > start_version - len(append_paths)))
        return reduce(
            DataFrame.union, (scan.select(*version.schema.names) for scan in scans)
        )

    def replace(self, rows: DataFrame, commit: Commit | None = None) -> None:
        """Overwrite the table with `rows`, unless `commit` was already applied."""
        version = self.version()
        if not version.includes(commit):
            self.publish(version, self.draft(rows), commit=commit)

    def append(self, rows: DataFrame, commit: Commit | None = None) -> None:
        """Append `rows`, unless `commit` was already applied. New columns extend the schema."""
        version = self.version()
        if version.includes(commit):
            return
        staged = self.draft(rows)
        current_schema = version.schema or StructType()
        schema = StructType(
            [
                *current_schema,
                *(f for f in staged.schema if f.name not in current_schema.names),
            ]
        )
        self.publish(
            version,
            staged._replace(schema=schema),
            version.folders,
            commit,
            kind="added",
        )

    def draft(self, rows: DataFrame) -> StagedWrite:
        """Write `rows` to a staging directory that is not yet visible to readers."""
        folder = f"{self.path}/draft-{uuid.uuid4().hex}"
        writer = rows.write
        if spec := self.partitioning:
            if spec.column not in rows.columns:
                writer = rows.withColumn(spec.column, F.expr(spec.expression)).write
            folder = f"{folder}-by-{spec.column}"
            writer = writer.partitionBy(spec.column)
            rows = rows.drop(spec.column)
        writer.parquet(folder)
        return StagedWrite(folder, rows.schema)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read a staged write including its partition column. Valid only until it is published."""
        return self.read_partitioned(TableVersion(0, (staged.folder,), staged.schema))

    def publish(
        self,
        previous: TableVersion,
        staged: StagedWrite,
        retained_dirs: Sequence[str] = (),
        commit: Commit | None = None,
        kind: str = "data",
    ) -> None:
        """Commit `retained_dirs` plus `staged` as the next version. Fails if `previous` is stale."""
        suffix = posixpath.basename(staged.folder).removeprefix("draft-")
        folder = f"{self.path}/{kind}-{previous.number + 1}-{suffix}"
        version = previous.after([*retained_dirs, folder], staged.schema, commit)
        manifest = version.to_json(self.path)
        filesystem.create_text(
            self.spark, self._manifest_path(version.number), manifest
        )
        self._rename_draft(version)

    def _discover(self, folders: list[str], schema: StructType) -> DataFrame:
        """Read one source table's partitioned directories, or single partitions, in one scan."""
        # Without ignoreInvalidPartitionPaths, Spark requires all partitions to share a parent.
        options = {
            "basePath": _get_source_table_path(folders[0]),
            "ignoreInvalidPartitionPaths": True,
        }
        return self.spark.read.schema(schema).options(**options).parquet(*folders)

    def _rename_draft(self, version: TableVersion) -> None:
        """Move a version's staging directory to its final path. Also recovers interrupted commits."""
        folder = version.folders[-1]
        staging_dir = (
            f"{self.path}/draft-{posixpath.basename(folder).split('-', 2)[-1]}"
        )
        if filesystem.exists(self.spark, staging_dir):
            filesystem.rename(self.spark, staging_dir, folder)

    def _initial_version(self) -> TableVersion:
        if self._origin is not None:
            origin_version = self._origin.version()
            return TableVersion(0, origin_version.folders, origin_version.schema)
        plain_path = f"{self.path}.parquet"
        return TableVersion(
            0,
            (plain_path,) if filesystem.exists(self.spark, plain_path) else (),
            self._schema,
        )

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/_version-{number:09d}.json"

    def _count_manifests(self) -> int:
        return filesystem.count_sequential_paths(self.spark, self._manifest_path)


def _get_source_table_path(folder: str) -> str:
    """Return the path of the table that wrote a partitioned directory."""
    return posixpath.dirname(folder.rpartition("-by-")[0])
