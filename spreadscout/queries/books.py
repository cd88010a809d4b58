"""Reports on the order books and their snapshot log."""

from pyspark.sql import DataFrame, SparkSession

from spreadscout.operators import books, depth, lifecycles, quotes, watchlists
from spreadscout.plans import upkeep
from spreadscout.queries.trials import create_scratch_run
from spreadscout.settings import DEFAULTS, Settings
from spreadscout.sources.warehouse import Warehouse


def current_order_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order book snapshot for each item."""
    return books.latest_books(
        Warehouse.existing(spark, data_dir).orders.read_partitioned()
    )


def item_order_book(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one item's current order book, with bids and asks together by ascending price."""
    orders_df = Warehouse.existing(spark, data_dir).orders.read()
    return books.item_book(orders_df, settings.item_id)


def snapshot_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the age of each item's latest snapshot and the longest gap between its snapshots."""
    warehouse = Warehouse.existing(spark, data_dir)
    watchlist_df = watchlists.get_watchlist_items(
        warehouse.watchlist.read(), watchlists.TURNOVER_LIST_NAME
    )
    return books.snapshot_freshness(warehouse.orders.read(), watchlist_df, settings.now)


def hub_margins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each item's trade hub and its margin there before and after fees."""
    orders_df = Warehouse.existing(spark, data_dir).orders.read()
    return quotes.hub_margins(orders_df, settings.fees)


def fee_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each item's net return at several broker fee rates, and its break-even fee."""
    orders_df = Warehouse.existing(spark, data_dir).orders.read()
    return quotes.fee_sensitivity(orders_df, settings.fees)


def all_station_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spread and order counts for each item at every station with an order for it."""
    return quotes.station_quotes(Warehouse.existing(spark, data_dir).orders.read())


def station_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stations by open orders, order value and number of items they are the hub for."""
    return quotes.station_market_share(
        Warehouse.existing(spark, data_dir).orders.read()
    )


def spread_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the home station's best quotes, spread and order counts for each snapshot."""
    orders_df = Warehouse.existing(spark, data_dir).orders.read()
    return quotes.spread_history(orders_df, settings.station_id)


def book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative units and value at each price level of the current order books."""
    return depth.depth_ladder(
        Warehouse.existing(spark, data_dir).orders.read_partitioned()
    )


def fill_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cost of buying the average daily volume in each snapshot."""
    warehouse = Warehouse.existing(spark, data_dir)
    return depth.fill_cost(
        warehouse.orders.read(), warehouse.history.read(), settings.today
    )


def cross_station_arbitrage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find items that can be bought at one station and immediately sold at another for a profit."""
    orders_df = Warehouse.existing(spark, data_dir).orders.read_partitioned()
    return depth.cross_station_arbitrage(orders_df, settings.fees)


def order_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's lifetime, number of price changes and filled volume."""
    return lifecycles.order_lifecycles(
        Warehouse.existing(spark, data_dir).orders.read()
    )


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals (SCD Type 2) of each order's price and remaining volume."""
    run = create_scratch_run(spark, data_dir)
    upkeep.publish_order_versions(run)
    return run.warehouse.table(upkeep.ORDER_VERSIONS).read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orders placed, removed, repriced and filled between consecutive snapshots."""
    return lifecycles.snapshot_changes(
        Warehouse.existing(spark, data_dir).orders.read()
    )
