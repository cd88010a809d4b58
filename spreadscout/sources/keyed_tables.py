"""Merge-on-read tables that support upserts by key, touching only the affected partitions."""

import posixpath
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadscout.operators.skew import lookup_join
from spreadscout.sources import filesystem
from spreadscout.sources.tables import Commit, Partitioning, Table, TableVersion

# A partition is compacted into a single directory once it accumulates this many writes.
_MAX_WRITES = 16

BY_ITEM = Partitioning("item_bucket", "pmod(hash(type_id), 32)")


def partition_by_date(column: str) -> Partitioning:
    """Return a partitioning by the calendar date of a timestamp column."""
    return Partitioning("date", f"CAST({column} AS DATE)")


class KeyedTable:
    """A table backed by a change log, where each key resolves to its most recently written rows.

    The log is partitioned by an expression over the keys, so an update reads, writes and compacts
    only the affected partitions. A key may have multiple rows, provided they fit in one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        partitioning: Partitioning = BY_ITEM,
    ) -> None:
        schema = StructType.fromDDL(f"{columns}, _deleted boolean, _revision long")
        self.log = Table(spark, path, schema, partitioning=partitioning)
        self.columns = schema.names[:-2]
        self.keys = list(keys)

    def read(
        self, matching: DataFrame | None = None, within: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching` on shared key columns.

        The scan is pruned to the partitions of `matching`. If it lacks the keys needed to derive
        them, `within` must be a predicate on the partition column.
        """
        version = self.log.version()
        changes = self.log.read_partitioned(version)
        if matching is not None and version.folders:
            join_keys = [key for key in self.keys if key in matching.columns]
            changes = changes.filter(
                self._partitions_of(matching) if within is None else within
            )
            changes = lookup_join(
                changes, matching.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        if len(version.folders) > 1:
            changes = self._latest(changes)
        return changes.filter(~F.col("_deleted")).select(*self.columns)

    def written_keys(self) -> DataFrame:
        """Return every key that has been upserted or deleted."""
        return self.log.read().select(*self.keys).distinct()

    def upsert(
        self,
        rows: DataFrame,
        commit: Commit | None = None,
        clearing: DataFrame | None = None,
    ) -> None:
        """Replace the rows of every key in `rows`, and delete any other keys in `clearing`."""
        self._fold_crowded_partitions()
        changes = rows.select(*self.columns, F.lit(False).alias("_deleted"))
        if clearing is not None:
            tombstones = clearing.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        revision = F.lit(self.log.version().number + 1).cast("long")
        self.log.append(
            self._in_few_files(changes.withColumn("_revision", revision)), commit
        )

    def _partitions_of(self, rows: DataFrame) -> Column:
        column, expression = self.log.partitioning
        # Safe to collect: there is only one value per bucket or calendar date.
        partition_values = [
            value for (value,) in rows.selectExpr(expression).distinct().collect()
        ]
        return F.col(column).isin(partition_values) | F.isnull(column)

    def _fold_crowded_partitions(self) -> None:
        version = self.log.version()
        if len(version.folders) < _MAX_WRITES:
            return
        partition_dirs = [
            path
            for folder in version.folders
            for path in self._partition_folders(folder)
        ]
        write_counts = Counter(map(posixpath.basename, partition_dirs))
        dirs_to_compact = [
            path
            for path in partition_dirs
            if write_counts[posixpath.basename(path)] >= _MAX_WRITES
        ]
        if dirs_to_compact:
            compacted = self._latest(
                self.log.read_version(replace(version, folders=tuple(dirs_to_compact)))
            )
            retained_dirs = sorted(set(partition_dirs) - set(dirs_to_compact))
            self.log.publish(
                version, self.log.draft(self._in_few_files(compacted)), retained_dirs
            )

    def _partition_folders(self, folder: str) -> list[str]:
        """List the partitions in a log directory, which may itself be one after compaction."""
        is_partitioned = folder.endswith(f"-by-{self.log.partitioning.column}")
        return (
            filesystem.list_subdirs(self.log.spark, folder)
            if is_partitioned
            else [folder]
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        revision_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_revision"))
        )
        return (
            changes.withColumn("_age", revision_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    def _in_few_files(self, changes: DataFrame) -> DataFrame:
        column, expression = self.log.partitioning
        return changes.withColumn(column, F.expr(expression)).hint("rebalance", column)


class ItemOverlayTable(Table):
    """A table that supports replacing individual items' rows without a full rewrite.

    Replacements are stored in a separate overlay table and merged on read. The next full
    `replace` resets the overlay, so it can also be used to compact them into the base table.
    """

    def replace_items(self, rows: DataFrame, items: DataFrame, commit: Commit) -> None:
        """Replace all rows for `items` with `rows`, unless `commit` was already applied."""
        self.replacements().upsert(rows, commit, clearing=items)

    def replacements(self) -> KeyedTable:
        """Return the overlay table of items replaced since the last full overwrite."""
        first_dir = posixpath.basename(next(iter(self.version().folders), ""))
        base_name = first_dir if first_dir.startswith("data-") else "start"
        path = f"{self.path}/items-since-{base_name}"
        return KeyedTable(self.spark, path, self._schema.toDDL(), ["type_id"])

    def read(self, since: TableVersion | None = None) -> DataFrame:
        """Return the current rows with the overlay applied, or the rows appended after `since`."""
        if since:
            return super().read(since)
        is_inherited = self._origin is not None and self.version().number == 0
        base_rows = self._origin.read() if is_inherited else super().read()
        replacements = self.replacements()
        if not replacements.log.exists():
            return base_rows
        unchanged_rows = lookup_join(
            base_rows, replacements.written_keys(), ["type_id"], "left_anti"
        )
        return unchanged_rows.select(*replacements.columns).union(replacements.read())
