"""JSON and XML feed definitions, and functions that validate and parse their files into rows."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spreadscout import schemas
from spreadscout.functions.times import floor_minutes
from spreadscout.operators.skew import lookup_join
from spreadscout.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP
from spreadscout.session import cached
from spreadscout.sources import layouts
from spreadscout.sources.documents import Field, parse_json, parse_xml
from spreadscout.sources.layouts import Layout
from spreadscout.sources.tables import Commit
from spreadscout.sources.warehouse import Warehouse

Parser = Callable[[Column, Sequence[Field], bool], Column]


@dataclass(frozen=True)
class Feed:
    """A type of landed file, defined by its path layout, record fields and document parser."""

    layout: Layout
    fields: tuple[Field, ...]
    parse: Parser
    wanted: Layout | None = None
    extras: bool = False

    def only(self, path_filter: Layout) -> Self:
        """Return a copy that skips files whose path is valid but does not match `path_filter`."""
        return replace(self, wanted=path_filter)

    def with_fields(self, field_types: Mapping[str, DataType]) -> Self:
        """Return a copy with additional lenient fields, which are null if they cannot be parsed."""
        added = (
            Field(name, name, dtype, lenient=True)
            for name, dtype in field_types.items()
        )
        return replace(self, fields=(*self.fields, *added))

    def with_extras(self) -> Self:
        """Return a copy that keeps undeclared fields in `documents.EXTRA_FIELDS_COLUMN`."""
        return replace(self, extras=True)


# Mappings between output columns and the feeds' source fields.
_HISTORY_FIELDS = (
    Field("trade_date", "date", DATE, required=True),
    Field("low_price", "lowPrice", DOUBLE),
    Field("high_price", "highPrice", DOUBLE),
    Field("avg_price", "avgPrice", DOUBLE),
    Field("volume", "volume", LONG),
    Field("order_count", "orderCount", LONG),
)
_ORDER_FIELDS = (
    Field("order_id", "id", LONG),
    Field("type_id", "type.id", LONG, required=True),
    Field("type_name", "type.name", STRING),
    Field("buy", "buy", BOOLEAN),
    Field("price", "price", DOUBLE),
    Field("volume", "volume", LONG),
    Field("volume_entered", "volumeEntered", LONG),
    Field("min_volume", "minVolume", LONG),
    Field("duration", "duration", INT),
    Field("order_range", "range", STRING),
    Field("issued", "issued", TIMESTAMP),
    Field("location_id", "location.id", LONG, required=True),
    Field("location_name", "location.name", STRING),
)
_REQUIRED_TRADE_COLUMNS = ("transactionid", "transactiondatetime", "typeid")
_TRADE_FIELDS = tuple(
    Field(
        column.name,
        column.name,
        column.dataType,
        required=column.name in _REQUIRED_TRADE_COLUMNS,
    )
    for column in schemas.LEDGER
)

HISTORY = Feed(layouts.HISTORY, _HISTORY_FIELDS, partial(parse_json, under="items"))
ORDERS = Feed(layouts.ORDERS, _ORDER_FIELDS, parse_json)
SIDES = Feed(layouts.SIDES, _ORDER_FIELDS, partial(parse_json, under="items"))
WALLET = Feed(layouts.WALLET, _TRADE_FIELDS, parse_xml)


def ensure_parallelism(files: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions, since parsing costs far more than reading."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(cores, "file_path")
        if files.rdd.getNumPartitions() < cores
        else files
    )


def check_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate files. Valid ones get `records`; invalid ones a `reason` and `detail`."""
    if feed.wanted:
        files = files.filter(feed.wanted.matches() | ~feed.layout.matches())
    content = F.when(
        feed.layout.matches(), _build_parse_expr(feed.parse, feed.fields, feed.extras)
    )
    # Filters are not pushed down through a generator, so each body is parsed only once
    # regardless of downstream operations.
    parse_expr = F.explode(F.array(content))
    parsed = F.col("parsed")

    def build_rejection(reason: str, detail: Column | str) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(detail).alias("detail"))

    rejection = (
        F.when(
            ~feed.layout.matches(),
            build_rejection("path", "the path fits no layout of the feed"),
        )
        .when(
            parsed.isNull(),
            build_rejection("document", "not one well-formed document of this shape"),
        )
        .when(
            parsed["problem"].isNotNull(), build_rejection("record", parsed["problem"])
        )
    )
    return (
        files.select("*", parse_expr.alias("parsed"))
        .withColumn("refused", rejection)
        .select(
            "file_path",
            "modified_at",
            "n_bytes",
            "refused.*",
            F.when(F.col("refused").isNotNull(), F.col("body")).alias("body"),
            F.when(F.col("refused").isNull(), parsed["records"]).alias("records"),
        )
    )


def sound_files(checked_files: DataFrame) -> DataFrame:
    """Return the valid files, with the item id from the path and the capture minute."""
    return checked_files.filter(F.col("reason").isNull()).select(
        "file_path",
        "modified_at",
        layouts.path_item().alias("path_item"),
        floor_minutes("modified_at").alias("recorded"),
        "records",
    )


def get_invalid_files(checked_files: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid files, including their bodies, in the quarantine table's schema."""
    return checked_files.filter(F.col("reason").isNotNull()).select(
        F.lit(feed.layout.name).alias("source_table"),
        "file_path",
        "modified_at",
        "n_bytes",
        "reason",
        "detail",
        "body",
    )


@contextmanager
def screened(
    files: DataFrame, feed: Feed, warehouse: Warehouse, commit: Commit
) -> Iterator[DataFrame]:
    """Quarantine the invalid files and yield the valid ones, parsing each file only once."""
    with cached(check_files(files, feed)) as checked_files:
        invalid_files = get_invalid_files(checked_files, feed).hint("rebalance")
        warehouse.quarantine(feed.layout.name).append(invalid_files, commit)
        yield sound_files(checked_files)


def records(valid_files: DataFrame) -> DataFrame:
    """Explode files into one row per record, with the file's columns and the record `position`."""
    exploded = valid_files.select(
        "*", F.posexplode("records").alias("position", "record")
    )
    return exploded.select("*", "record.*").drop("records", "record")


def to_history_rows(valid_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert history records to history table rows. The item id appears only in the file path."""
    rows = records(valid_files).withColumnRenamed("path_item", "type_id")
    return rows.select(*schemas.HISTORY.names, *extra_columns)


def to_order_rows(valid_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert order records to snapshot log rows."""
    return records(valid_files).select(*schemas.ORDERS.names, *extra_columns)


def to_trade_rows(valid_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert wallet records to ledger rows, each with its source file's path and timestamp."""
    return records(valid_files).select(
        "file_path", "modified_at", *schemas.LEDGER.names, *extra_columns
    )


def get_latest_file_per_item(valid_files: DataFrame) -> DataFrame:
    """Return the timestamp and path of each item's latest file, breaking ties by greatest path."""
    return (
        valid_files.groupBy(F.col("path_item").alias("type_id"))
        .agg(F.max(F.struct("modified_at", "file_path")).alias("file"))
        .select("type_id", "file.*")
    )


def filter_files_by_path(
    valid_files: DataFrame, selected_files: DataFrame
) -> DataFrame:
    """Keep files whose path is in `selected_files`. Selecting by path avoids shuffling records."""
    return lookup_join(
        valid_files, selected_files.select("file_path"), ["file_path"], "left_semi"
    )


@cache
def _build_parse_expr(parse: Parser, fields: tuple[Field, ...], extras: bool) -> Column:
    """Build the parse expression. Cached because it is large and every micro-batch needs it."""
    return parse(F.col("body"), fields, extras)
