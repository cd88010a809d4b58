"""Hourly bars and sessionization of the account's trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadscout.functions.times import floor_minutes, minutes_between
from spreadscout.operators.trades import (
    trade_value,
    transaction_type,
    units_by_side_aggs,
)

BAR_KEY = ("type_id", "transactiontype", "hour_start")


def hourly_bars(trades: DataFrame) -> DataFrame:
    """Aggregate the output of `get_valid_trades` into bars per item, side and clock hour."""
    single_trade_bars = trades.select(
        "type_id",
        transaction_type(),
        floor_minutes("traded_at", 60).alias("hour_start"),
        F.lit(1).alias("n_trades"),
        F.col("quantity").alias("units"),
        trade_value().alias("value_isk"),
        *(
            F.col("price").alias(name)
            for name in ("low_price", "high_price", "last_price")
        ),
        F.struct("traded_at", "transactionid").alias("last_trade"),
    )
    return merge_bars(single_trade_bars)


def merge_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial bars into one bar per item, side and hour."""
    # Spark sorts by these keys before the shuffle, and time-ordered bars compress better.
    merged = partial_bars.groupBy("hour_start", "transactiontype", "type_id").agg(
        *(F.sum(name).alias(name) for name in ("n_trades", "units", "value_isk")),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.max_by("last_price", "last_trade").alias("last_price"),
        F.max("last_trade").alias("last_trade"),
    )
    return merged.select(*BAR_KEY, *merged.drop(*BAR_KEY).columns)


def partial_sessions(trades: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate the output of `get_valid_trades` per item and `gap_minutes` time bucket.

    Trades in a bucket always share a session, and even high-volume items have few buckets.
    """
    time_bucket = floor_minutes("traded_at", gap_minutes).alias("slot")
    return (
        trades.groupBy("type_id", time_bucket)
        .agg(
            F.min("traded_at").alias("first_trade"),
            F.max("traded_at").alias("last_trade"),
            F.count("*").alias("n_trades"),
            *units_by_side_aggs(),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge an item's partial or full sessions that overlap or are at most `gap_minutes` apart."""
    item_window = Window.partitionBy("type_id").orderBy("first_trade")
    previous_end = F.max("last_trade").over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = minutes_between(previous_end, F.col("first_trade")) > gap_minutes
    return (
        sessions.withColumn("after_pause", is_new_session)
        .withColumn("session", F.count_if("after_pause").over(item_window))
        .groupBy("type_id", "session")
        .agg(
            F.min("first_trade").alias("first_trade"),
            F.max("last_trade").alias("last_trade"),
            *(
                F.sum(name).alias(name)
                for name in ("n_trades", "bought_units", "sold_units")
            ),
        )
        .drop("session")
    )
