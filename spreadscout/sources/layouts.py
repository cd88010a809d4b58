"""Landing path layouts for each feed, with helpers to build and parse the paths."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_ID_PATTERN = "[1-9][0-9]{0,17}"


@dataclass(frozen=True)
class Layout:
    """A path layout of the form `<folder>/<pattern>`. `name` also names its packed table."""

    name: str
    folder: str
    pattern: str

    def matches(self) -> Column:
        """Return a predicate for whether `file_path` fully matches this layout."""
        return F.col("file_path").rlike(rf"\A{self.folder}/(?:{self.pattern})\z")


def _history_layout(pattern: str) -> Layout:
    return Layout("history_files", "market_history", pattern)


HISTORY = _history_layout(rf"(?:history_|{_ID_PATTERN}/){_ID_PATTERN}\.json")
FLAT_HISTORY = _history_layout(rf"history_{_ID_PATTERN}\.json")
ORDERS = Layout("order_files", "market_orders", rf"[^/]+/orders_{_ID_PATTERN}\.json")
SIDES = Layout("side_files", "market_sides", rf"(?:buy|sell)/{_ID_PATTERN}\.json")
WALLET = Layout("wallet_files", "market_txns", r"[^/]+\.xml")
ITEM_LISTS = Layout("list_files", "lists", r"(?:turnover|active|ids)/[^/]+\.csv")
CATALOGS = Layout("list_files", "lists", r"catalog/[^/]+\.csv")


def region_history(region_id: int) -> Layout:
    """Return the layout of the history files in a region's directory."""
    return _history_layout(rf"{region_id}/{_ID_PATTERN}\.json")


def home_history_layout(region_id: int) -> Layout:
    """Return the layout of all home region history files, both flat and in its directory."""
    return _history_layout(rf"(?:history_|{region_id}/){_ID_PATTERN}\.json")


def path_item() -> Column:
    """Extract the item id from the end of a JSON file name."""
    return F.regexp_extract("file_path", r"([0-9]+)\.json\z", 1).try_cast("long")


def path_subfolder() -> Column:
    """Extract the feed's subdirectory name: a region, pull, order book side or list type."""
    return F.regexp_extract("file_path", r"\A[^/]+/([^/]+)/", 1)


def flat_history_path() -> Column:
    """Build the flat-layout history file path for `type_id`."""
    return F.format_string(f"{HISTORY.folder}/history_%s.json", "type_id")


def order_book_path(pull: str) -> Column:
    """Build the order book file path for `type_id` in the given pull."""
    return F.format_string(f"{ORDERS.folder}/%s/orders_%s.json", F.lit(pull), "type_id")


def side_paths(type_id: int) -> list[str]:
    """Return the file paths for the buy and sell sides of an item's order book."""
    return [f"{SIDES.folder}/{side}/{type_id}.json" for side in ("buy", "sell")]


def history_region(home_region_id: int) -> Column:
    """Derive a history file's region id. Flat-layout files belong to the home region."""
    return F.when(FLAT_HISTORY.matches(), home_region_id).otherwise(
        path_subfolder().cast("long")
    )
