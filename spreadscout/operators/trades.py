"""Reports on the account's own trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscout.functions.aggregates import sum_if
from spreadscout.functions.sides import is_bid_at
from spreadscout.operators import quotes
from spreadscout.operators.catalog import with_names
from spreadscout.operators.history import DAY_KEY, latest_captures, latest_priced_days
from spreadscout.operators.quotes import SNAPSHOT_KEY
from spreadscout.operators.running import as_of_join
from spreadscout.settings import Fees, Settings


def filter_well_formed_trades(ledger: DataFrame) -> DataFrame:
    """Filter a batch or streaming ledger to rows with a valid side and positive quantity and price."""
    side = F.col("transactiontype")
    is_valid = (F.col("quantity") > 0) & (F.col("price") > 0) & side.isin("buy", "sell")
    # Excluding string columns lets Spark use hash aggregation instead of sort aggregation.
    return ledger.filter(is_valid).select(
        "transactionid",
        F.col("typeid").alias("type_id"),
        F.col("transactiondatetime").alias("traded_at"),
        (side == "buy").alias("buy"),
        "quantity",
        "price",
        "clientid",
        "stationid",
    )


def get_valid_trades(ledger: DataFrame) -> DataFrame:
    """Return well-formed trades, deduplicated by transaction ID."""
    return filter_well_formed_trades(ledger).dropDuplicates(["transactionid"])


def transaction_type() -> Column:
    """Convert the `buy` flag to the ledger's `transactiontype` value."""
    return F.when(F.col("buy"), "buy").otherwise("sell").alias("transactiontype")


def trade_value() -> Column:
    """Return the trade value before fees."""
    return F.col("price") * F.col("quantity")


def signed_quantity() -> Column:
    """Return the trade quantity, positive for buys and negative for sells."""
    return F.when(F.col("buy"), F.col("quantity")).otherwise(-F.col("quantity"))


def units_by_side_aggs() -> list[Column]:
    """Return the aggregate expressions for `bought_units` and `sold_units`."""
    buy, quantity = F.col("buy"), F.col("quantity")
    return [
        sum_if(buy, quantity).alias("bought_units"),
        sum_if(~buy, quantity).alias("sold_units"),
    ]


def compute_daily_positions(ledger: DataFrame, fees: Fees) -> DataFrame:
    """Compute daily buys and sells per item, with the running position and cash after fees."""
    buy = F.col("buy")
    window = Window.partitionBy("type_id").orderBy("trade_date")
    return (
        get_valid_trades(ledger)
        .groupBy("type_id", _trade_date())
        .agg(
            *units_by_side_aggs(),
            (sum_if(buy, trade_value()) * fees.buy_factor).alias("spent_isk"),
            (sum_if(~buy, trade_value()) * fees.sell_factor).alias("received_isk"),
        )
        .withColumns(
            {
                "position_units": F.sum(
                    F.col("bought_units") - F.col("sold_units")
                ).over(window),
                "cash_isk": F.sum(F.col("received_isk") - F.col("spent_isk")).over(
                    window
                ),
            }
        )
    )


def compute_own_market_share(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Compare the account's volume and average price with the market's per item, day and side."""
    own_daily = (
        get_valid_trades(ledger)
        .groupBy("type_id", _trade_date(), transaction_type())
        .agg(
            F.sum("quantity").alias("own_units"),
            (F.sum(trade_value()) / F.sum("quantity")).alias("own_price"),
        )
    )
    market_daily = latest_captures(history).select(
        *DAY_KEY,
        F.col("volume").alias("market_units"),
        F.col("avg_price").alias("market_price"),
    )
    return own_daily.join(market_daily, list(DAY_KEY), "left").withColumns(
        {
            "volume_share": F.try_divide("own_units", "market_units"),
            "price_ratio": F.try_divide("own_price", "market_price"),
        }
    )


def top_counterparties(ledger: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each item's `top_n` suppliers and customers by volume, with their volume share."""
    side_key = ["type_id", "buy"]
    client_key = ["type_id", "buy", "clientid"]
    is_total = F.col("is_total")
    aggregated = (
        get_valid_trades(ledger)
        .groupingSets([side_key, client_key], *client_key)
        .agg(
            (F.grouping("clientid") == 1).alias("is_total"),
            F.count("*").alias("n_trades"),
            F.sum("quantity").alias("units"),
            F.sum(trade_value()).alias("value_isk"),
        )
        .filter(is_total | F.col("clientid").isNotNull())
    )
    # Rank each side's subtotal first so it survives the top-N filter. Spark applies the rank limit
    # within each task before the shuffle, so no task receives all of an item's clients.
    window = Window.partitionBy(*side_key).orderBy(
        is_total.desc(), F.desc("units"), "clientid"
    )
    return (
        aggregated.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top_n + 1)
        .withColumn("unit_share", F.col("units") / F.first("units").over(window))
        .filter(~is_total)
        .select(
            "type_id",
            transaction_type(),
            (F.col("place") - 1).alias("client_rank"),
            "clientid",
            "n_trades",
            "units",
            "value_isk",
            "unit_share",
        )
    )


def join_trades_to_quotes(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each trade to its station's best bid and ask as of the trade time.

    `edge_isk` is the gain relative to executing immediately against the opposite quote.
    """
    station_quote = F.struct("location_id", F.struct("best_ask", "best_bid"))
    last_trade_time = ledger.agg(F.max("transactiondatetime")).scalar()
    snapshots = (
        quotes.station_summaries(orders.filter(F.col("recorded") <= last_trade_time))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max("best_region_bid").alias("region_bid"),
            F.collect_list(station_quote).alias("stations"),
        )
    )
    trades = get_valid_trades(ledger).drop("clientid")
    local_quote = F.try_element_at(F.map_from_entries("stations"), "stationid")
    ask = local_quote["best_ask"]
    bid = F.greatest(local_quote["best_bid"], "region_bid")
    edge = F.when(F.col("buy"), ask - F.col("price")).otherwise(F.col("price") - bid)
    return as_of_join(trades, snapshots, ["type_id"], "traded_at", "recorded").select(
        "transactionid",
        "type_id",
        F.col("recorded").alias("quote_time"),
        ask.alias("best_ask"),
        bid.alias("best_bid"),
        (edge * F.col("quantity")).alias("edge_isk"),
    )


def value_inventory(
    ledger: DataFrame,
    orders: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Value inventory at the home station's current best bid, or else at the last traded price."""
    inventory = (
        get_valid_trades(ledger)
        .groupBy("type_id")
        .agg(F.sum(signed_quantity()).alias("position_units"))
        .filter(F.col("position_units") > 0)
    )
    valid_bid = F.when(
        is_bid_at(settings.station_id) & (F.col("price") > 0), F.col("price")
    )
    bids = quotes.keep_latest(
        orders.groupBy(*SNAPSHOT_KEY).agg(F.max(valid_bid).alias("bid"))
    )
    last_prices = (
        latest_priced_days(history.filter(F.col("trade_date") <= settings.today))
        .groupBy("type_id")
        .agg(F.max_by("avg_price", "trade_date").alias("last_price"))
    )
    priced = inventory.join(bids, "type_id", "left").join(
        last_prices, "type_id", "left"
    )
    unit_price = F.coalesce("bid", "last_price")
    price_source = (
        F.when(F.col("bid").isNotNull(), "bid")
        .when(F.col("last_price").isNotNull(), "history")
        .otherwise("none")
    )
    return with_names(priced, catalog).select(
        "type_id",
        "type_name",
        "position_units",
        unit_price.alias("unit_price"),
        price_source.alias("price_source"),
        (F.col("position_units") * unit_price).alias("value_isk"),
    )


def _trade_date() -> Column:
    return F.col("traded_at").cast("date").alias("trade_date")
