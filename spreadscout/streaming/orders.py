"""Streaming margins and alerts computed from the order snapshot log.

Rows may arrive out of order, and a snapshot may span several micro-batches. Each batch is
aggregated to a few rows per item before it is merged with stored state, and only the affected
items are rewritten.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadscout.functions.sides import (
    best_price_sort_key,
    best_price,
    is_ask_at,
    is_bid_at,
)
from spreadscout.operators import quotes
from spreadscout.session import cached
from spreadscout.settings import Settings
from spreadscout.sources.keyed_tables import KeyedTable, partition_by_date
from spreadscout.sources.tables import Commit, Table
from spreadscout.sources.warehouse import Warehouse
from spreadscout.streaming import batches
from spreadscout.streaming.batches import CATCH_UP, Pace
from spreadscout.streaming.inputs import read_table_stream

_SIDE_KEY = ["type_id", "buy"]
_QUOTE_KEY = ["type_id", "buy", "recorded"]


def live_hub_margins(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each item's trade hub and margin after fees in its latest snapshot."""
    columns = """
        type_id long, recorded timestamp_ntz, n_orders long, hub_id long, max_buy double,
        min_sell double, margin_actual double"""
    return warehouse.keyed_table("live_hub_margins", columns, ["type_id"])


def live_station_totals(warehouse: Warehouse) -> KeyedTable:
    """Return the table of station order counts and best prices in each item's latest snapshot."""
    columns = """
        type_id long, recorded timestamp_ntz, location_id long, n_orders long,
        n_active_orders long, best_ask double, best_bid double"""
    return warehouse.keyed_table("live_station_totals", columns, ["type_id"])


def home_quotes(warehouse: Warehouse) -> KeyedTable:
    """Return the table of the home station's best price per item, side and snapshot."""
    columns = "type_id long, buy boolean, recorded timestamp_ntz, best_price double"
    return warehouse.keyed_table("home_quotes", columns, _QUOTE_KEY)


def undercut_alerts(warehouse: Warehouse) -> KeyedTable:
    """Return the table of snapshots where the home station's best ask fell or best bid rose."""
    columns = """
        type_id long, buy boolean, recorded timestamp_ntz, best_price double,
        previous_recorded timestamp_ntz, previous_price double"""
    return warehouse.keyed_table(
        "undercut_alerts", columns, _QUOTE_KEY, partition_by_date("recorded")
    )


def follow_hub_margins(
    log: Table, warehouse: Warehouse, settings: Settings, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Incrementally update `live_hub_margins`, using `live_station_totals` as the only state."""
    margins_table = live_hub_margins(warehouse)
    totals_table = live_station_totals(warehouse)

    def upsert_margins(batch: DataFrame, commit: Commit) -> None:
        stored_totals = totals_table.read(matching=batch)
        summaries = (
            quotes.station_summaries(batch)
            .select(*stored_totals.columns)
            .union(stored_totals)
        )
        with cached(
            quotes.keep_latest(_merge_station_summaries(summaries))
        ) as latest_totals:
            hubs = quotes.hub_quotes(latest_totals, quotes.SNAPSHOT_KEY)
            margins_table.upsert(quotes.with_margins(hubs, settings.fees), commit)
            # Write the totals last so that a replayed batch is never double-counted.
            totals_table.upsert(latest_totals, commit)

    orders = read_table_stream(log, warehouse, "hub_margins", pace)
    return batches.start_batches(orders, warehouse, "hub_margins", upsert_margins, pace)


def follow_undercuts(
    log: Table, warehouse: Warehouse, settings: Settings, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Incrementally update `undercut_alerts`. Late rows correct or retract subsequent alerts."""
    alerts_table = undercut_alerts(warehouse)
    quotes_table = home_quotes(warehouse)
    is_competing = is_ask_at(settings.station_id) | is_bid_at(settings.station_id)
    is_undercut = best_price_sort_key("best_price") < best_price_sort_key(
        "previous_price"
    )

    def upsert_alerts(batch: DataFrame, commit: Commit) -> None:
        stored_quotes = quotes_table.read(matching=batch.select(*_SIDE_KEY))
        with cached(_get_affected_quotes(batch, stored_quotes)) as affected:
            alerts_table.upsert(
                affected.filter(is_undercut),
                commit,
                clearing=affected.filter("was_known"),
            )
            quotes_table.upsert(affected.filter("has_arrivals"), commit)

    orders = read_table_stream(log, warehouse, "undercuts", pace)
    competing_orders = orders.filter(is_competing & (F.col("price") > 0)).select(
        *_QUOTE_KEY, "price"
    )
    return batches.start_batches(
        competing_orders, warehouse, "undercuts", upsert_alerts, pace
    )


def _merge_station_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial station summaries into one row per snapshot and station."""
    return summaries.groupBy(*quotes.SNAPSHOT_KEY, "location_id").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_active_orders").alias("n_active_orders"),
        F.min("best_ask").alias("best_ask"),
        F.max("best_bid").alias("best_bid"),
    )


def _get_affected_quotes(new_orders: DataFrame, stored_quotes: DataFrame) -> DataFrame:
    """Return each side's quotes from its earliest new order on, each with the previous quote."""
    side_window = Window.partitionBy(*_SIDE_KEY).orderBy("recorded")
    prices = new_orders.withColumn("is_new", F.lit(True)).union(
        stored_quotes.select("*", F.lit(False))
    )
    return (
        prices.groupBy(*_QUOTE_KEY)
        .agg(
            best_price().alias("best_price"),
            F.bool_or("is_new").alias("has_arrivals"),
            F.bool_or(~F.col("is_new")).alias("was_known"),
        )
        .withColumns(
            {
                "previous_recorded": F.lag("recorded").over(side_window),
                "previous_price": F.lag("best_price").over(side_window),
                "is_affected": F.bool_or("has_arrivals").over(side_window),
            }
        )
        .filter("is_affected")
    )
