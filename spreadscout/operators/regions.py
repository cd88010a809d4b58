"""Cross-region price comparisons."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscout.functions import pricing
from spreadscout.functions.times import in_last_days
from spreadscout.operators.history import DAY_KEY
from spreadscout.settings import Fees


def price_gaps(history: DataFrame, today: date, days: int, fees: Fees) -> DataFrame:
    """Compute the arbitrage profit per item and (origin, destination) region pair.

    `history` must include `region_id`, plus `modified_at`, `file_path` and `position`, which
    determine the latest record for each day. Regions are compared by volume-weighted average price
    over the dates on which the item traded in both. Transport costs are ignored.

    Records are deduplicated to one row per item, day and region before the self-join, so the
    fan-out per join key depends only on the number of regions, not on the number of records.
    """
    recency_key = F.struct("modified_at", "file_path", "position")
    daily_prices = (
        history.filter(in_last_days(today, days))
        .groupBy(*DAY_KEY, "region_id")
        .agg(
            *(
                F.max_by(name, recency_key).alias(name)
                for name in ("avg_price", "volume")
            )
        )
        .filter((F.col("avg_price") > 0) & (F.col("volume") > 0))
    )
    origins, destinations = (
        daily_prices.toDF(
            *DAY_KEY, f"{prefix}_region", f"{prefix}_price", f"{prefix}_units"
        )
        for prefix in ("from", "to")
    )
    vwap_aggs = (
        (F.sum(F.col(price) * F.col(units)) / F.sum(F.col(units).cast("double"))).alias(
            price
        )
        for price, units in [("from_price", "from_units"), ("to_price", "to_units")]
    )
    sell_price = F.col("to_price")
    buy_price = F.col("from_price")
    unit_profit = pricing.net_profit(sell_price, buy_price, fees)
    route_key = ["type_id", "from_region", "to_region"]
    return (
        origins.join(destinations, list(DAY_KEY))
        .filter(F.col("from_region") != F.col("to_region"))
        .groupBy(*route_key)
        .agg(
            F.count("*").alias("n_days"),
            *vwap_aggs,
            F.avg(F.least("from_units", "to_units")).alias("daily_units"),
        )
        .select(
            *route_key,
            "n_days",
            "from_price",
            "to_price",
            unit_profit.alias("unit_profit"),
            pricing.net_return(sell_price, buy_price, fees).alias("net_return"),
            "daily_units",
            (unit_profit * F.col("daily_units")).alias("profit_isk"),
        )
    )
