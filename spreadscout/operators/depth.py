"""Order book depth: depth ladders, fill costs and cross-station arbitrage."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.functions.sides import best_price_sort_key, is_fillable
from spreadscout.functions.times import in_last_days
from spreadscout.operators.books import latest_books
from spreadscout.operators.quotes import SNAPSHOT_KEY
from spreadscout.operators.running import running_count, running_sum, with_running
from spreadscout.operators.skew import lookup_join
from spreadscout.session import materialize
from spreadscout.settings import Fees


def price_levels(orders: DataFrame, *keys: str) -> DataFrame:
    """Count fillable orders and sum their units, grouped by `keys` and price."""
    return (
        orders.filter(is_fillable())
        .groupBy(*keys, "price")
        .agg(F.count("*").alias("n_orders"), F.sum("volume").alias("units"))
    )


def depth_ladder(orders: DataFrame) -> DataFrame:
    """Compute cumulative units and ISK by price level for each side of the latest order books."""
    ladder = with_running(
        price_levels(latest_books(orders), "type_id", "buy"),
        keys=["type_id", "buy"],
        order=[best_price_sort_key()],
        price_level=running_count(),
        cumulative_units=running_sum("units"),
        cumulative_isk=running_sum(F.col("price") * F.col("units")),
    )
    return ladder.select(
        "type_id",
        "buy",
        "price_level",
        "price",
        "n_orders",
        "units",
        "cumulative_units",
        "cumulative_isk",
    )


def fill_cost(
    orders: DataFrame, history: DataFrame, today: date, days: int = 7
) -> DataFrame:
    """Compute the cost of buying the average daily volume from each snapshot's cheapest asks."""
    target_volumes = (
        history.filter(in_last_days(today, days))
        .groupBy("type_id")
        .agg(F.avg("volume").alias("wanted_units"))
        .filter(F.col("wanted_units") > 0)
    )
    ask_levels = price_levels(orders.filter(~F.col("buy")), *SNAPSHOT_KEY).drop(
        "n_orders"
    )
    ladder = with_running(
        lookup_join(materialize(ask_levels), target_volumes, ["type_id"]),
        keys=SNAPSHOT_KEY,
        order=["price"],
        cheaper_units=running_sum("units").before(),
    )
    remaining_units = F.col("wanted_units") - F.col("cheaper_units")
    bought_units = F.least("units", remaining_units)
    filled_units = F.sum(bought_units)
    cost = F.sum(bought_units * F.col("price"))
    return (
        ladder.filter(remaining_units > 0)
        .groupBy(*SNAPSHOT_KEY, "wanted_units")
        .agg(
            filled_units.alias("filled_units"),
            cost.alias("cost_isk"),
            (cost / filled_units).alias("mean_price"),
            F.min("price").alias("best_price"),
        )
    )


def cross_station_arbitrage(orders: DataFrame, fees: Fees) -> DataFrame:
    """Find station pairs where the best ask at one is below the other's best bid after tax.

    Filling existing orders incurs no broker fee. Each order book is first reduced to one quote per
    station and side, and only profitable pairs are exploded into rows.
    """
    best_quotes = (
        price_levels(latest_books(orders), "type_id", "location_id", "buy")
        .groupBy("type_id", "location_id", "buy")
        .agg(
            *(
                F.min_by(name, best_price_sort_key()).alias(name)
                for name in ("price", "units")
            )
        )
    )
    quote = F.struct("location_id", "price", "units")
    quotes_by_item = best_quotes.groupBy("type_id").agg(
        F.collect_list(F.when(~F.col("buy"), quote)).alias("asks"),
        F.collect_list(F.when(F.col("buy"), quote)).alias("bids"),
    )
    source, target = F.col("source"), F.col("target")

    def unit_profit(bid: Column) -> Column:
        return bid["price"] * (1 - fees.tax) - source["price"]

    def is_arbitrage(bid: Column) -> Column:
        return (bid["location_id"] != source["location_id"]) & (unit_profit(bid) > 0)

    units = F.least(source["units"], target["units"])
    return (
        quotes_by_item.select("type_id", "bids", F.explode("asks").alias("source"))
        .select(
            "type_id",
            "source",
            F.explode(F.filter("bids", is_arbitrage)).alias("target"),
        )
        .select(
            "type_id",
            source["location_id"].alias("from_id"),
            target["location_id"].alias("to_id"),
            source["price"].alias("ask"),
            target["price"].alias("bid"),
            unit_profit(target).alias("unit_profit"),
            units.alias("units"),
            (unit_profit(target) * units).alias("profit_isk"),
        )
    )
