"""Turnover, margin and profit formulas. Null inputs and division by zero return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spreadscout.settings import Fees


def turnover() -> Column:
    """Return the daily traded value of a history row (average price times volume)."""
    return F.col("avg_price") * F.col("volume")


def volume_split() -> dict[str, Column]:
    """Split daily volume into `high_vol` and `low_vol`, assuming all trades hit the high or low.

    Units at the high were bought from sellers and units at the low were sold to bidders, so the
    two columns estimate order flow on each side of the book. They are not clamped or rounded.
    """
    volume, low = F.col("volume"), F.col("low_price")
    high_volume = F.try_divide(
        volume * (F.col("avg_price") - low), F.col("high_price") - low
    )
    return {"high_vol": high_volume, "low_vol": volume - high_volume}


def clamped_split(low: Column, high: Column, average: Column, volume: Column) -> Column:
    """Return a struct of `high_units`, `low_units` and `split_kind`, clamped to daily volume."""

    def build_split(kind: str, high_share: Column | float) -> Column:
        return F.struct(
            (volume * high_share).alias("high_units"),
            (volume * (1 - high_share)).alias("low_units"),
            F.lit(kind).alias("split_kind"),
        )

    return (
        F.when(low.isNull() | high.isNull() | average.isNull() | volume.isNull(), None)
        .when(high <= low, build_split("even", 0.5))
        .when(average < low, build_split("clamped", 0.0))
        .when(average > high, build_split("clamped", 1.0))
        .otherwise(build_split("solved", (average - low) / (high - low)))
    )


def gross_margin(ask: Column, bid: Column) -> Column:
    """Return the bid-ask spread as a fraction of the bid."""
    return F.try_divide(ask - bid, bid)


def spread_columns() -> dict[str, Column]:
    """Return the spread between `best_ask` and `best_bid`, absolute and relative to the bid."""
    ask, bid = F.col("best_ask"), F.col("best_bid")
    return {"marginisk": ask - bid, "marginpercent": gross_margin(ask, bid)}


def net_profit(ask: Column, bid: Column, fees: Fees) -> Column:
    """Return the per-unit profit after fees from buying at the bid and selling at the ask."""
    return ask * fees.sell_factor - bid * fees.buy_factor


def net_return(ask: Column, bid: Column, fees: Fees) -> Column:
    """Return net profit as a fraction of the purchase cost, including fees."""
    return F.try_divide(net_profit(ask, bid, fees), bid * fees.buy_factor)


def margin_after_fees(ask: Column, bid: Column, fees: Fees) -> Column:
    """Return the margin used for scoring: net profit divided by the bid, times the buy factor.

    This equals `net_return`, the true return on cost, multiplied by the buy factor squared.
    """
    return F.try_divide(net_profit(ask, bid, fees), bid) * fees.buy_factor


def expected_daily_profit() -> Column:
    """Return the margin after fees times the daily turnover of the lower-volume side."""
    return F.col("margin_actual") * F.col("limit_vol_7day") * F.col("avg_price_7day")
