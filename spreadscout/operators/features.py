"""Per-item features for trading at one station, and an API for adding custom features."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.functions.pricing import spread_columns
from spreadscout.functions.sides import is_ask_at, is_bid_at
from spreadscout.functions.times import (
    in_past_week,
    timestamp_ntz_literal,
    minutes_between,
)
from spreadscout.operators.history import with_turnover


@dataclass(frozen=True)
class Market:
    """Input DataFrames for computing features at a given station and point in time.

    Attributes:
        orders: All orders, across all stations.
        history: All history rows, with turnover added as `volume_isk`.
        asks: The sell orders at the station.
        bids: The buy orders whose range includes the station.
        competing: The union of the asks and bids.
        past_week: The history of the last seven days.
    """

    orders: DataFrame
    history: DataFrame
    asks: DataFrame
    bids: DataFrame
    competing: DataFrame
    past_week: DataFrame

    @classmethod
    def at(
        cls, orders: DataFrame, history: DataFrame, station_id: int, now: datetime
    ) -> Self:
        """Create the market view for `station_id` at time `now`."""
        history = with_turnover(history)
        return cls(
            orders=orders,
            history=history,
            asks=orders.filter(is_ask_at(station_id)),
            bids=orders.filter(is_bid_at(station_id)),
            competing=orders.filter(is_ask_at(station_id) | is_bid_at(station_id)),
            past_week=history.filter(in_past_week(now)),
        )


FeatureFunction = Callable[[Market], DataFrame]

_IS_BUY = {"asks": False, "bids": True}


class FeatureSet:
    """Builder for a per-item feature table with one column per named feature.

    Names are lowercased. The table has a row for every item covered by at least one feature, with
    nulls for missing feature values.
    """

    def __init__(self) -> None:
        self._names: list[str] = []
        self._aggregates: dict[str, dict[str, Column]] = {}
        self._functions: dict[str, FeatureFunction] = {}
        self._formulas: dict[str, Column] = {}

    def aggregate(self, name: str, source: str, expr: Column) -> Self:
        """Add an aggregate over each item's rows in the `Market` attribute `source`.

        This is the cheapest kind of feature: aggregates over the same source share a single scan,
        as do those over `asks` and `bids`.
        """
        if source not in Market.__annotations__:
            raise ValueError(f"source must be one of {list(Market.__annotations__)}")
        self._aggregates.setdefault(source, {})[self._claim(name)] = expr
        return self

    def derive(self, name: str, expr: Column) -> Self:
        """Add a feature derived from previously added features."""
        self._formulas[self._claim(name)] = expr
        return self

    def register(self, name: str, func: FeatureFunction) -> Self:
        """Add a custom function that takes a `Market` and returns `type_id` and a value per item."""
        self._functions[self._claim(name)] = func
        return self

    def build(self, market: Market) -> DataFrame:
        """Compute all features."""
        feature_dfs = [
            getattr(market, source).groupBy("type_id").agg(*_alias_columns(exprs))
            for source, exprs in self._aggregates.items()
            if source not in _IS_BUY
        ]
        # Group by side so asks and bids share one scan. Each aggregate is null on the other side.
        side_exprs = {
            name: F.when(F.col("buy") == is_buy, expr)
            for source, is_buy in _IS_BUY.items()
            for name, expr in self._aggregates.get(source, {}).items()
        }
        if side_exprs:
            by_side = market.competing.groupBy("type_id", "buy").agg(
                *_alias_columns(side_exprs)
            )
            feature_dfs.append(by_side.select("type_id", *side_exprs))
        feature_dfs += [
            _rename_feature_column(name, func(market))
            for name, func in self._functions.items()
        ]
        if not feature_dfs:
            raise ValueError("There are no features to build")
        # A union followed by a per-item aggregation acts as a full outer join in a single shuffle.
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), feature_dfs
        )
        value_cols = unioned.drop("type_id").columns
        features = unioned.groupBy("type_id").agg(
            *map(_single_value_or_error, value_cols)
        )
        for name, formula in self._formulas.items():
            features = features.withColumn(name, formula)
        return features.select("type_id", *self._names)

    def _claim(self, name: str) -> str:
        column = name.lower()
        if column in ("type_id", *self._names):
            raise ValueError(f"The name {column!r} is taken")
        self._names.append(column)
        return column


def station_features(now: datetime) -> FeatureSet:
    """Return the standard features: best quotes, spread, weekly volume, competition, staleness."""
    staleness = minutes_between(F.max("issued"), timestamp_ntz_literal(now))
    spread = spread_columns()
    return (
        FeatureSet()
        .aggregate("best_ask", "asks", F.min("price"))
        .aggregate("best_bid", "bids", F.max("price"))
        .derive("marginisk", spread["marginisk"])
        .derive("marginpercent", spread["marginpercent"])
        .aggregate("volumeiskavg1week", "past_week", F.avg("volume_isk"))
        .aggregate("volumeunitsavg1week", "past_week", F.avg("volume"))
        .aggregate("numcompetingsellorders", "asks", F.count("order_id"))
        .aggregate("numcompetingbuyorders", "bids", F.count("order_id"))
        .aggregate("minutessincesellupdate", "asks", staleness)
        .aggregate("minutessincebuyupdate", "bids", staleness)
    )


def _alias_columns(exprs: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in exprs.items()]


def _rename_feature_column(name: str, feature_df: DataFrame) -> DataFrame:
    value_cols = feature_df.drop("type_id").columns
    if "type_id" not in feature_df.columns or len(value_cols) != 1:
        raise ValueError(
            f"{name} must return type_id and one value, not {feature_df.columns}"
        )
    return feature_df.withColumnRenamed(value_cols[0], name)


def _single_value_or_error(name: str) -> Column:
    multiple_values_error = F.raise_error(f"{name} has several values for one item")
    value = F.first(name, ignorenulls=True)
    return F.when(F.count(name) > 1, multiple_values_error).otherwise(value).alias(name)
