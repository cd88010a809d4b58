"""Backtest the profit from trading on the opportunity scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscout.functions.pricing import clamped_split
from spreadscout.operators.history import DAY_KEY, latest_captures
from spreadscout.operators.opportunities import expected_profit_history
from spreadscout.operators.running import running_count, running_sum, with_running
from spreadscout.settings import Fees


def backtest(
    orders: DataFrame, history: DataFrame, today: date, fees: Fees
) -> DataFrame:
    """Rank each day's items by expected profit and simulate the profit from quoting them that day.

    Each day is planned from the previous day's last snapshot to avoid look-ahead bias. A bid fills
    if the day's low reached it and an ask fills if the high did, each capped at the units traded
    at that extreme. Unsold units are liquidated at the low. `top_realized_isk` is the cumulative
    profit of all picks up to and including this rank.
    """
    start_date = orders.agg(F.min("recorded").cast("date")).scalar()
    daily_history = latest_captures(
        history.filter(F.col("trade_date").between(start_date, today))
    )
    low, high, bid, ask = map(F.col, ("low_price", "high_price", "max_buy", "min_sell"))
    volume_split = clamped_split(low, high, F.col("avg_price"), F.col("volume"))
    bought = F.col("bought_units")
    sold = F.col("sold_units")
    liquidation_proceeds = (bought - sold) * low * (1 - fees.tax)
    realized_profit = (
        sold * ask * fees.sell_factor
        + liquidation_proceeds
        - bought * bid * fees.buy_factor
    )
    outcome_columns = ["expected_isk", "bought_units", "sold_units", "realized_isk"]
    simulated_trades = (
        _build_trade_plans(orders, history, today, fees)
        .join(daily_history, list(DAY_KEY), "left")
        .withColumn(
            "bought_units",
            _filled_units(
                low <= bid, F.col("limit_vol_7day"), volume_split["low_units"]
            ),
        )
        .withColumn(
            "sold_units", _filled_units(high >= ask, bought, volume_split["high_units"])
        )
        .withColumn("realized_isk", F.when(bought != 0, realized_profit).otherwise(0.0))
    )
    ranked = with_running(
        simulated_trades.select(*DAY_KEY, *outcome_columns),
        keys=["trade_date"],
        order=[F.round("expected_isk").desc(), "type_id"],
        pick_rank=running_count(),
        top_realized_isk=running_sum("realized_isk"),
    )
    return ranked.select(
        "trade_date", "type_id", "pick_rank", *outcome_columns, "top_realized_isk"
    )


def _build_trade_plans(
    orders: DataFrame, history: DataFrame, today: date, fees: Fees
) -> DataFrame:
    """Return profitable scores from each item's last daily snapshot, for the next `trade_date`."""
    last_recorded = F.max("recorded").over(Window.partitionBy(*DAY_KEY))
    return (
        expected_profit_history(orders, history, fees)
        .withColumnRenamed("margin_isk_7day", "expected_isk")
        .withColumn("trade_date", F.date_add(F.col("recorded").cast("date"), 1))
        .withColumn("is_last", F.col("recorded") == last_recorded)
        .filter(F.col("is_last") & (F.col("trade_date") <= today))
        .filter("max_buy > 0 AND limit_vol_7day > 0 AND expected_isk >= 1")
    )


def _filled_units(
    price_reached: Column, order_units: Column, traded_units: Column
) -> Column:
    return F.when(
        price_reached & traded_units.isNotNull(), F.least(order_units, traded_units)
    ).otherwise(0.0)
