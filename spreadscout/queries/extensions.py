"""Examples of the two extension points: custom features and custom row rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscout.functions.pricing import clamped_split
from spreadscout.operators.features import FeatureSet, Market
from spreadscout.operators.medians import exact_median
from spreadscout.operators.row_rules import apply_row_rule
from spreadscout.settings import DEFAULTS, Settings
from spreadscout.sources.warehouse import Warehouse


def custom_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Register four user-defined features and build them into one table."""
    features = (
        FeatureSet()
        .aggregate("NumStations", "orders", F.count_distinct("location_id"))
        .aggregate("PriceRange", "history", F.max("high_price") - F.min("low_price"))
        .register(
            "MedianBid", lambda market: exact_median(market.bids, ["type_id"], "price")
        )
        .register("AskOverAverage", _ask_to_average_ratio)
    )
    warehouse = Warehouse.existing(spark, data_dir)
    orders_df = warehouse.orders.read()
    history_df = warehouse.history.read()
    return features.build(
        Market.at(orders_df, history_df, settings.station_id, settings.now)
    )


def custom_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user-defined rule, the clamped volume split, to every history row."""
    split_df = apply_row_rule(
        Warehouse.existing(spark, data_dir).history.read(),
        clamped_split,
        inputs=["low_price", "high_price", "avg_price", "volume"],
        outputs="high_units double, low_units double, split_kind string",
    )
    return split_df.select(
        "type_id", "trade_date", "recorded", "high_units", "low_units", "split_kind"
    )


def _ask_to_average_ratio(market: Market) -> DataFrame:
    best_ask_df = market.asks.groupBy("type_id").agg(F.min("price").alias("ask"))
    avg_price_df = market.history.groupBy("type_id").agg(
        F.avg("avg_price").alias("average")
    )
    return best_ask_df.join(avg_price_df, "type_id").select(
        "type_id", F.try_divide("ask", "average")
    )
