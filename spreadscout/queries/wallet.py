"""Queries for ingesting the account's trades into the ledger and analyzing profit and loss."""

from pyspark.sql import DataFrame, SparkSession

from spreadscout import schemas
from spreadscout.operators import costs, trades
from spreadscout.operators.ledger import reconcile
from spreadscout.plans import loading
from spreadscout.queries.trials import create_scratch_run
from spreadscout.settings import DEFAULTS, Settings
from spreadscout.sources import feeds, layouts
from spreadscout.sources.documents import EXTRA_FIELDS_COLUMN
from spreadscout.sources.landing import Landing
from spreadscout.sources.warehouse import Warehouse


def stage_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the trades from all wallet files as CSV and read them back."""
    run = create_scratch_run(spark, data_dir)
    loading.stage_transactions(run)
    return (
        run.warehouse.export(loading.STAGED_TRANSACTIONS)
        .read()
        .drop("modified_at", EXTRA_FIELDS_COLUMN)
    )


def sync_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing trades, including late-arriving ones, and return the updated ledger."""
    run = create_scratch_run(spark, data_dir)
    loading.sync_ledger(run)
    return run.warehouse.ledger.read().select(*schemas.LEDGER.names)


def ledger_high_water_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the trades whose ID is above the ledger's high-water mark."""
    run = create_scratch_run(spark, data_dir)
    start_version = run.warehouse.ledger.version()
    loading.load_transactions(run)
    return run.warehouse.ledger.read(since=start_version).drop(EXTRA_FIELDS_COLUMN)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trade ID in the wallet files or ledger as stored, duplicated, new or late."""
    files = feeds.ensure_parallelism(Landing(spark, data_dir).files(layouts.WALLET))
    incoming_df = feeds.to_trade_rows(
        feeds.sound_files(feeds.check_files(files, feeds.WALLET))
    )
    return reconcile(incoming_df, Warehouse.existing(spark, data_dir).ledger.read())


def ledger_daily_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily buys and sells per item, with running inventory and cash flow after fees."""
    ledger = Warehouse.existing(spark, data_dir).ledger.read()
    return trades.compute_daily_positions(ledger, settings.fees)


def fifo_realized_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the realized profit after fees for each sale, using FIFO lot matching."""
    ledger = Warehouse.existing(spark, data_dir).ledger.read()
    return costs.fifo_profit(ledger, settings.fees)


def average_cost_basis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the inventory, moving average cost and break-even price after each trade."""
    ledger = Warehouse.existing(spark, data_dir).ledger.read()
    return costs.average_cost(ledger, settings.fees)


def trades_against_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the best quotes at its station in the latest preceding snapshot."""
    warehouse = Warehouse.existing(spark, data_dir)
    return trades.join_trades_to_quotes(
        warehouse.ledger.read(), warehouse.orders.read()
    )


def own_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's share of each item's daily volume and its prices versus the market."""
    warehouse = Warehouse.existing(spark, data_dir)
    return trades.compute_own_market_share(
        warehouse.ledger.read(), warehouse.history.read()
    )


def inventory_valuation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Value inventory at the home station's best bid, falling back to the last traded price."""
    warehouse = Warehouse.existing(spark, data_dir)
    return trades.value_inventory(
        warehouse.ledger.read(),
        warehouse.orders.read(),
        warehouse.history.read(),
        warehouse.catalog.read(),
        settings,
    )


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three suppliers and customers for each item."""
    return trades.top_counterparties(Warehouse.existing(spark, data_dir).ledger.read())
