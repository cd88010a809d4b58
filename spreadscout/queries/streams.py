"""Queries that run streaming jobs to completion over a data directory and return their output."""

from pyspark.sql import DataFrame, SparkSession

from spreadscout import schemas
from spreadscout.queries.trials import create_scratch_run
from spreadscout.settings import DEFAULTS, Settings
from spreadscout.sources.warehouse import Warehouse
from spreadscout.streaming import files, orders, trades


def stream_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed order files into an empty snapshot log and return it."""
    run = create_scratch_run(spark, data_dir, empty=True)
    files.follow_order_files(run.landing, run.warehouse).awaitTermination()
    return run.warehouse.orders.read().select(*schemas.ORDERS.names)


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream wallet files into the ledger and return the new trades, each appended exactly once."""
    run = create_scratch_run(spark, data_dir)
    start_version = run.warehouse.ledger.version()
    files.follow_wallet_files(run.landing, run.warehouse).awaitTermination()
    return run.warehouse.ledger.read(since=start_version).select(*schemas.LEDGER.names)


def stream_history_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each item's weekly volume features, computed from its latest landed history file."""
    run = create_scratch_run(spark, data_dir, settings)
    files.follow_history_files(run.landing, run.warehouse, settings).awaitTermination()
    return files.live_volume_features(run.warehouse).read().drop("modified_at")


def stream_hub_margins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the live table of each item's trade hub and margin after fees."""
    run = create_scratch_run(spark, data_dir, settings)
    order_log = Warehouse(spark, data_dir).orders
    orders.follow_hub_margins(order_log, run.warehouse, settings).awaitTermination()
    return orders.live_hub_margins(run.warehouse).read()


def stream_undercut_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an alert for each time the home station's best ask is undercut or best bid outbid."""
    run = create_scratch_run(spark, data_dir, settings)
    order_log = Warehouse(spark, data_dir).orders
    orders.follow_undercuts(order_log, run.warehouse, settings).awaitTermination()
    return orders.undercut_alerts(run.warehouse).read()


def stream_hourly_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the account's trades into hourly bars per item and side."""
    run = create_scratch_run(spark, data_dir)
    ledger = Warehouse(spark, data_dir).ledger
    trades.follow_hourly_bars(ledger, run.warehouse).awaitTermination()
    return trades.hourly_bars(run.warehouse).read().drop("last_trade")


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the account's trades into session windows per item."""
    run = create_scratch_run(spark, data_dir)
    ledger = Warehouse(spark, data_dir).ledger
    trades.follow_sessions(ledger, run.warehouse).awaitTermination()
    return trades.trading_sessions(run.warehouse).read()
