"""The warehouse directory holding the tables that jobs read and write."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import SparkSession

from spreadscout import schemas
from spreadscout.settings import Settings
from spreadscout.sources import filesystem
from spreadscout.sources.csv_exports import CsvExport
from spreadscout.sources.keyed_tables import BY_ITEM, ItemOverlayTable, KeyedTable
from spreadscout.sources.tables import Partitioning, Table

_CORE_TABLES = {
    "market_orders": schemas.ORDERS,
    "market_history": schemas.HISTORY,
    "wallet_ledger": schemas.LEDGER,
    "item_types": schemas.CATALOG,
    "watchlist": schemas.WATCHLIST,
}
_PARTITIONINGS = {
    "market_orders": Partitioning("capture_date", "CAST(recorded AS DATE)")
}


class Warehouse:
    """The tables under `root`. A directory of plain `<table>.parquet` data is a valid warehouse.

    With an `origin`, the core tables start as shallow clones of that warehouse's tables. No data
    is copied and the origin is never modified, which suits trial runs and read-only data.
    """

    def __init__(
        self, spark: SparkSession, root: str, origin: Self | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._origin = origin

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing warehouse, so a mistyped path raises instead of reading as empty."""
        if not filesystem.exists(spark, str(root)):
            raise FileNotFoundError(f"There is no warehouse at {root}")
        return cls(spark, root)

    @property
    def orders(self) -> Table:
        """The log of order-book snapshots."""
        return self.table("market_orders")

    @property
    def history(self) -> ItemOverlayTable:
        """Daily prices and volumes in the home region."""
        return self.table("market_history")

    @property
    def ledger(self) -> Table:
        """The account's own trades."""
        return self.table("wallet_ledger")

    @property
    def catalog(self) -> Table:
        """Item ids and names."""
        return self.table("item_types")

    @property
    def watchlist(self) -> Table:
        """The named item lists currently in use."""
        return self.table("watchlist")

    def table(self, name: str) -> Table:
        """Return a core table or job output table. Core tables read as empty until written."""
        schema = _CORE_TABLES.get(name)
        origin = self._origin.table(name) if self._origin and schema else None
        table_cls = ItemOverlayTable if name == "market_history" else Table
        return table_cls(
            self.spark, f"{self.root}/{name}", schema, origin, _PARTITIONINGS.get(name)
        )

    def keyed_table(
        self,
        name: str,
        columns: str,
        keys: Sequence[str],
        partitioning: Partitioning = BY_ITEM,
    ) -> KeyedTable:
        """Return a table for streaming upserts by key. `columns` is its schema as a DDL string."""
        return KeyedTable(
            self.spark, f"{self.root}/{name}", columns, keys, partitioning
        )

    def export(self, name: str) -> CsvExport:
        """Return a CSV export with a header. Its latest version is at `exports/<name>/current`."""
        return CsvExport(self.spark, f"{self.root}/exports/{name}")

    def quarantine(self, name: str) -> Table:
        """Return the table of a job's rejected input and rejection reasons."""
        return self.table(f"quarantine/{name}")

    def model(self, name: str) -> Table:
        """Return the table of a fitted model's parameters."""
        return self.table(f"models/{name}")

    def stored_settings(self, folder: str) -> Settings | None:
        """Load the settings saved for the run or stream at `folder`, or None if it never started."""
        if not filesystem.exists(self.spark, path := f"{folder}.settings"):
            return None
        return Settings.from_json(filesystem.read_text(self.spark, path))

    def hold_to_settings(self, folder: str, settings: Settings) -> None:
        """Persist a run's or stream's settings on first start, and raise if they later differ."""
        stored_json = filesystem.read_or_create_text(
            self.spark, f"{folder}.settings", settings.to_json()
        )
        settings.require_same(Settings.from_json(stored_json))
