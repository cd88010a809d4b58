"""Best prices, trade hubs and margins.

Quotes are derived from `station_summaries`, which is partially aggregated before the shuffle and
reduces each item to one row per snapshot and station, regardless of its order count.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscout.functions import pricing
from spreadscout.functions.aggregates import sum_if
from spreadscout.functions.sides import is_ask_at, is_bid_at, is_region_bid
from spreadscout.session import materialize
from spreadscout.settings import Fees

SNAPSHOT_KEY = ("type_id", "recorded")


def station_summaries(
    orders: DataFrame, book_key: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Aggregate order counts, best prices and order value per order book and station."""
    buy, price = F.col("buy"), F.col("price")
    return orders.groupBy(*book_key, "location_id").agg(
        F.count("*").alias("n_orders"),
        F.count("issued").alias("n_active_orders"),
        F.count_if(~buy).alias("n_asks"),
        F.count_if(buy & ~is_region_bid()).alias("n_local_bids"),
        F.count_if(is_region_bid()).alias("n_region_bids"),
        F.min(F.when(~buy, price)).alias("best_ask"),
        F.max(F.when(buy, price)).alias("best_bid"),
        F.max(F.when(is_region_bid(), price)).alias("best_region_bid"),
        sum_if(buy, price * F.col("volume")).alias("bid_isk"),
        sum_if(~buy, price * F.col("volume")).alias("ask_isk"),
    )


def latest_snapshot_times(orders: DataFrame) -> DataFrame:
    """Return each item's latest `recorded` timestamp and its row count across all snapshots."""
    return orders.groupBy("type_id").agg(
        F.max("recorded").alias("recorded"), F.count("*").alias("n_rows")
    )


def keep_latest(summaries: DataFrame) -> DataFrame:
    """Filter summaries to each item's latest snapshot. For raw orders, see `latest_books`."""
    recency_rank = F.rank().over(
        Window.partitionBy("type_id").orderBy(F.desc("recorded"))
    )
    return (
        summaries.withColumn("_age", recency_rank)
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def current_station_summaries(orders: DataFrame) -> DataFrame:
    """Return the station summaries for each item's latest order book."""
    return keep_latest(station_summaries(orders))


def hub_quotes(
    summaries: DataFrame, book_key: Sequence[str] = ("type_id",)
) -> DataFrame:
    """Return each order book's hub, the best ask at that hub and the best bid across stations.

    The hub is the station with the most orders. Ties are broken by the lowest station ID.
    """
    hub = F.min_by(F.struct("location_id", "n_orders", "best_ask"), _hub_sort_key())
    return summaries.groupBy(*book_key).agg(
        F.sum("n_orders").alias("n_orders"),
        hub["location_id"].alias("hub_id"),
        hub["n_orders"].alias("hub_orders"),
        F.max("best_bid").alias("max_buy"),
        hub["best_ask"].alias("min_sell"),
        F.sum("n_active_orders").alias("n_active_orders"),
    )


def with_margins(hubs: DataFrame, fees: Fees) -> DataFrame:
    """Add `margin`, `margin_actual` and `net_return` to the output of `hub_quotes`."""
    ask, bid = F.col("min_sell"), F.col("max_buy")
    return hubs.withColumns(
        {
            "margin": pricing.gross_margin(ask, bid),
            "margin_actual": pricing.margin_after_fees(ask, bid, fees),
            "net_return": pricing.net_return(ask, bid, fees),
        }
    )


def hub_margins(orders: DataFrame, fees: Fees) -> DataFrame:
    """Return each item's current hub and its margin before and after fees."""
    return with_margins(hub_quotes(current_station_summaries(orders)), fees).select(
        "type_id",
        "hub_id",
        "hub_orders",
        "max_buy",
        "min_sell",
        "margin",
        "margin_actual",
        "net_return",
        "n_active_orders",
    )


def fee_sensitivity(
    orders: DataFrame, fees: Fees, basis_points: Sequence[int] = (0, 100, 200, 260, 500)
) -> DataFrame:
    """Compute each item's net return at its hub for each broker fee, plus the break-even fee."""
    ask, bid = F.col("min_sell"), F.col("max_buy")

    def build_scenario(fee_bp: int) -> Column:
        scenario_fees = replace(fees, broker=fee_bp / 10_000)
        return F.struct(
            F.lit(fee_bp).alias("fee_bp"),
            pricing.net_profit(ask, bid, scenario_fees).alias("net_isk"),
            pricing.net_return(ask, bid, scenario_fees).alias("net_return"),
        )

    break_even = pricing.net_profit(ask, bid, replace(fees, broker=0)) / (ask + bid)
    return (
        hub_quotes(current_station_summaries(orders))
        .filter((ask > 0) & (bid > 0))
        .select(
            "type_id",
            F.inline(F.array(*map(build_scenario, basis_points))),
            break_even.alias("break_even_fee"),
        )
    )


def station_quotes(orders: DataFrame) -> DataFrame:
    """Compute the current spread and order counts per item and station, with region-wide bids."""
    item_window = Window.partitionBy("type_id")
    return (
        current_station_summaries(orders)
        .select(
            "type_id",
            "location_id",
            "best_ask",
            F.greatest("best_bid", F.max("best_region_bid").over(item_window)).alias(
                "best_bid"
            ),
            "n_asks",
            (F.col("n_local_bids") + F.sum("n_region_bids").over(item_window)).alias(
                "n_bids"
            ),
        )
        .withColumns(pricing.spread_columns())
    )


def station_market_share(orders: DataFrame) -> DataFrame:
    """Compute each station's open order count and share, order value and number of hub items."""
    hub_rank = F.row_number().over(
        Window.partitionBy("type_id").orderBy(_hub_sort_key())
    )
    stations = (
        current_station_summaries(orders)
        .withColumn("is_hub", hub_rank == 1)
        .groupBy("location_id")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.count("*").alias("n_items"),
            F.count_if("is_hub").alias("n_hub_items"),
            F.sum("bid_isk").alias("bid_isk"),
            F.sum("ask_isk").alias("ask_isk"),
        )
    )
    stations = materialize(stations)
    total_orders = stations.agg(F.sum("n_orders")).scalar()
    return stations.withColumn("order_share", F.col("n_orders") / total_orders)


def spread_history(orders: DataFrame, station_id: int) -> DataFrame:
    """Compute one station's best prices, spread and order counts for every snapshot."""
    is_ask = is_ask_at(station_id)
    is_bid = is_bid_at(station_id)
    return (
        orders.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.min(F.when(is_ask, F.col("price"))).alias("best_ask"),
            F.max(F.when(is_bid, F.col("price"))).alias("best_bid"),
            F.count_if(is_ask).alias("n_asks"),
            F.count_if(is_bid).alias("n_bids"),
        )
        .withColumns(pricing.spread_columns())
    )


def _hub_sort_key() -> Column:
    return F.struct(-F.col("n_orders"), "location_id")
