"""Streaming ingestion of landing files into the core tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadscout import schemas
from spreadscout.functions.pricing import turnover
from spreadscout.functions.times import in_past_week
from spreadscout.operators.ledger import filter_not_in_ledger
from spreadscout.settings import Settings
from spreadscout.sources import feeds, layouts
from spreadscout.sources.documents import EXTRA_FIELDS_COLUMN
from spreadscout.sources.keyed_tables import KeyedTable
from spreadscout.sources.landing import Landing
from spreadscout.sources.tables import Commit
from spreadscout.sources.warehouse import Warehouse
from spreadscout.streaming.batches import CATCH_UP, Pace, get_checkpoint_dir
from spreadscout.streaming.inputs import start_feed_stream


def live_volume_features(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each item's latest history file and its weekly volume features."""
    columns = """
        type_id long, file_path string, modified_at timestamp_ntz, recorded timestamp_ntz,
        n_records long, last_date date, volumeiskavg1week double, volumeunitsavg1week double"""
    return warehouse.keyed_table("live_volume_features", columns, ["type_id"])


def follow_order_files(
    landing: Landing, warehouse: Warehouse, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Start a stream that appends each new order book file to the snapshot log."""

    def append_orders(valid_files: DataFrame, commit: Commit) -> None:
        warehouse.orders.append(
            feeds.to_order_rows(valid_files, EXTRA_FIELDS_COLUMN), commit
        )

    return start_feed_stream(
        landing, feeds.ORDERS.with_extras(), warehouse, append_orders, pace
    )


def follow_wallet_files(
    landing: Landing, warehouse: Warehouse, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Start a stream that appends deduplicated trades from new wallet files to the ledger.

    Transaction IDs are checked against the ledger itself. There is no watermark, so late trades
    are never dropped.
    """

    def append_trades(valid_files: DataFrame, commit: Commit) -> None:
        trades = feeds.records(valid_files).select(
            *schemas.LEDGER.names, EXTRA_FIELDS_COLUMN
        )
        new_trades = filter_not_in_ledger(
            trades.dropDuplicates(["transactionid"]), warehouse.ledger.read()
        )
        warehouse.ledger.append(new_trades, commit)

    return start_feed_stream(
        landing, feeds.WALLET.with_extras(), warehouse, append_trades, pace
    )


def follow_history_files(
    landing: Landing, warehouse: Warehouse, settings: Settings, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Replace an item's history and its `live_volume_features` when a newer file arrives.

    Settings are pinned on the stream's first start, so results are the same after a restart. The
    one-week feature window is therefore fixed; the batch jobs can compute features from the
    refreshed history as of any time.
    """
    features = live_volume_features(warehouse)
    feed = feeds.HISTORY.only(layouts.home_history_layout(settings.region_id))
    warehouse.hold_to_settings(
        get_checkpoint_dir(warehouse, feed.layout.name), settings
    )

    def refresh_items(valid_files: DataFrame, commit: Commit) -> None:
        selected_files = _filter_newer_than_stored(
            feeds.get_latest_file_per_item(valid_files), features
        )
        newer_files = feeds.filter_files_by_path(valid_files, selected_files)
        item_files = newer_files.withColumnRenamed("path_item", "type_id")
        warehouse.history.replace_items(
            feeds.to_history_rows(newer_files), item_files, commit
        )
        # Write features last: they determine which files count as newer if the batch is replayed.
        features.upsert(_compute_volume_features(item_files, settings.now), commit)

    return start_feed_stream(landing, feed, warehouse, refresh_items, pace)


def _filter_newer_than_stored(files: DataFrame, features: KeyedTable) -> DataFrame:
    file_version = F.struct("modified_at", "file_path")
    stored_versions = features.read(matching=files).select(
        "type_id", file_version.alias("stored")
    )
    is_newer = F.col("stored").isNull() | (file_version > F.col("stored"))
    return files.join(stored_versions, "type_id", "left").filter(is_newer)


def _compute_volume_features(files: DataFrame, now: datetime) -> DataFrame:
    file_columns = ["type_id", "file_path", "modified_at", "recorded"]
    is_recent = in_past_week(now)
    return (
        files.select(*file_columns, F.inline_outer("records"))
        .groupBy(*file_columns)
        .agg(
            F.count("trade_date").alias("n_records"),
            F.max("trade_date").alias("last_date"),
            F.avg(F.when(is_recent, turnover())).alias("volumeiskavg1week"),
            F.avg(F.when(is_recent, F.col("volume"))).alias("volumeunitsavg1week"),
        )
    )
