"""Score trading opportunities by weighting order book margins with historical liquidity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscout.functions.pricing import expected_daily_profit
from spreadscout.operators import liquidity, quotes
from spreadscout.operators.catalog import for_top_items, with_names
from spreadscout.operators.quotes import SNAPSHOT_KEY
from spreadscout.operators.running import running_count, running_sum, with_running
from spreadscout.session import materialize
from spreadscout.settings import Fees, Settings

# Lookback window for the averages used to compute expected profit.
PROFIT_DAYS = 7


def score_top_items(
    history: DataFrame, orders: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Compute liquidity, hub margin and expected daily profit for the most traded items.

    `orders` is the snapshot log or, if it has no `recorded` column, a table of current order books.
    Only the ranking aggregates all items; other steps filter to the top items during the scan.
    """
    today = settings.today
    top_items = materialize(
        liquidity.most_traded(
            history, today, settings.score_days, settings.top_n
        ).select("type_id")
    )
    horizons = sorted({*settings.horizons, settings.score_days, PROFIT_DAYS})
    top_history, top_orders, top_catalog = (
        for_top_items(df, top_items, settings.top_n)
        for df in (history, orders, catalog)
    )
    averages = liquidity.horizon_averages(top_history, today, horizons)

    if "recorded" in top_orders.columns:
        stations = quotes.keep_latest(quotes.station_summaries(top_orders))
    else:
        stations = quotes.station_summaries(top_orders, book_key=["type_id"])
    margins = quotes.with_margins(quotes.hub_quotes(stations), settings.fees)

    return with_names(averages.join(margins, "type_id", "left"), top_catalog).select(
        "type_id",
        "type_name",
        *averages.drop("type_id").columns,
        "max_buy",
        "min_sell",
        "margin",
        "margin_actual",
        "n_active_orders",
        expected_daily_profit().alias("margin_isk_7day"),
    )


def expected_profit_history(
    orders: DataFrame, history: DataFrame, fees: Fees
) -> DataFrame:
    """Compute each snapshot's expected profit using only trading days completed before it."""
    hubs = quotes.hub_quotes(quotes.station_summaries(orders), SNAPSHOT_KEY)
    snapshots = quotes.with_margins(hubs, fees).withColumn(
        "trade_date", F.col("recorded").cast("date")
    )
    start_date = orders.agg(F.date_sub(F.min("recorded"), PROFIT_DAYS + 1)).scalar()
    daily_totals = liquidity.daily_totals(
        history.filter(F.col("trade_date") >= start_date)
    )
    # Union snapshots and trading days into one timeline per item to avoid a range join.
    timeline = snapshots.unionByName(daily_totals, allowMissingColumns=True)
    lookback_window = liquidity.days_around(-PROFIT_DAYS - 1, -1)
    return (
        liquidity.with_day_number(timeline)
        .select(
            *SNAPSHOT_KEY,
            "hub_id",
            "max_buy",
            "min_sell",
            "margin_actual",
            liquidity.mean_over("limit_vol", lookback_window).alias("limit_vol_7day"),
            liquidity.mean_over("avg_price", lookback_window).alias("avg_price_7day"),
        )
        .filter(F.col("recorded").isNotNull())
        .withColumn("margin_isk_7day", expected_daily_profit())
    )


def allocate_budget(
    orders: DataFrame, history: DataFrame, settings: Settings
) -> DataFrame:
    """Allocate the budget greedily by net return, capping items at one day's tradable volume."""
    averages = liquidity.horizon_averages(history, settings.today, [PROFIT_DAYS])
    bid = F.col("max_buy")
    net_return = F.col("net_return")
    capacity = bid * settings.fees.buy_factor * F.col("limit_vol_7day")
    candidates = (
        quotes.hub_margins(orders, settings.fees)
        .join(averages, "type_id")
        .filter((bid > 0) & (net_return > 0) & (capacity > 0))
        .select("type_id", "net_return", capacity.alias("capacity_isk"))
    )
    ranked = with_running(
        candidates,
        keys=[],
        # Round so that returns differing only by floating-point error are treated as ties.
        order=[F.round(net_return, 9).desc(), "type_id"],
        priority=running_count(),
        claimed=running_sum("capacity_isk").before(),
    )
    remaining_budget = F.greatest(F.lit(0.0), float(settings.budget) - F.col("claimed"))
    allocated = F.least("capacity_isk", remaining_budget)
    return ranked.select(
        "type_id",
        "priority",
        "net_return",
        "capacity_isk",
        allocated.alias("allocated_isk"),
        (allocated * net_return).alias("profit_isk"),
    )
