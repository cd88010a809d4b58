"""Versioned CSV exports, published at a stable path for external tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from spreadscout.sources import filesystem
from spreadscout.sources.tables import Commit, TableVersion

# These options make the write/read round trip lossless.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**_CSV_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# With a nullValue that never occurs, an empty field is null if unquoted and "" if quoted.
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0null\0"}
_METADATA_FILE = "_edition.json"


class CsvExport:
    """A versioned export. The latest version is in `<path>/current`, as CSV files with a header.

    Each version is written to a staging directory and renamed into place after the previous one
    is archived to `<path>/edition-<number>`. A failure between the two renames leaves no current
    version until the job is rerun, but never a partial or mixed one. This requires a file system
    with atomic directory renames, such as HDFS or a local disk.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.current_path = f"{self.path}/current"

    def exists(self) -> bool:
        """Return whether a current version exists."""
        return filesystem.exists(self.spark, self.current_path)

    def superseded(self) -> dict[int, str]:
        """Map archived version numbers, from 1, to paths. The current one has the next number."""
        count = filesystem.count_sequential_paths(self.spark, self._edition_path)
        return {version: self._edition_path(version) for version in range(1, count + 1)}

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current version, or the given archived one, with its stored schema."""
        path = self._edition_path(version) if version else self.current_path
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(f"Nothing has been exported to {path}")
        return self.spark.read.options(**_READ_OPTIONS).csv(
            path, self._describe(path).schema
        )

    def replace(self, rows: DataFrame, commit: Commit | None = None) -> None:
        """Publish `rows` as the next version, unless `commit` has already been applied."""
        n_superseded = filesystem.count_sequential_paths(self.spark, self._edition_path)
        previous = TableVersion(0, (), None)
        if self.exists():
            previous = self._describe(self.current_path)
        elif n_superseded:
            previous = self._describe(self._edition_path(n_superseded))
        if previous.includes(commit):
            return
        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        rows.write.options(**_WRITE_OPTIONS).csv(staging_dir)
        metadata = previous.after([], rows.schema, commit).to_json(self.path)
        filesystem.create_text(self.spark, f"{staging_dir}/{_METADATA_FILE}", metadata)
        if self.exists():
            filesystem.rename(
                self.spark, self.current_path, self._edition_path(n_superseded + 1)
            )
        filesystem.rename(self.spark, staging_dir, self.current_path)

    def _edition_path(self, version: int) -> str:
        return f"{self.path}/edition-{version}"

    def _describe(self, version_dir: str) -> TableVersion:
        """Read the schema and commit history of the version in `version_dir`."""
        text = filesystem.read_text(self.spark, f"{version_dir}/{_METADATA_FILE}")
        return TableVersion.from_json(0, text, self.path)
