"""Tests for station features and opportunity scores against hand-computed values on a small market."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spreadscout import FeatureSet, Fees, Settings
from spreadscout.operators import opportunities, quotes
from spreadscout.operators.books import latest_books
from spreadscout.operators.features import Market, station_features
from spreadscout.operators.row_rules import apply_row_rule
from tests.samples import (
    NOW,
    ask,
    at,
    bid,
    create_catalog_df,
    day,
    create_history_df,
    create_orders_df,
)
from tests.support import assert_same_rows, collect_rows

SETTINGS = Settings(station_id=100)


@pytest.fixture
def history(spark):
    cheap_item = {"type_id": 2, "low_price": 4.0, "high_price": 6.0}
    rows = [
        day(0, 12.5, 100),
        day(1, 17.5, 200),
        day(
            6, 15.0, 60, low_price=15.0, high_price=15.0
        ),  # low equals high, so no volume split
        day(7, 15.0, 40),  # in the 7-day window, but more than 168 hours ago
        day(30, 10.0, 10),
        day(31, 20.0, 999),  # outside every window
        day(1, 7.0, 10, **cheap_item),  # average price above the high price
        day(-1, 5.0, 30, **cheap_item),  # future trade date
        day(21, 2.0, 50, type_id=4),
    ]
    return create_history_df(spark, rows)


@pytest.fixture
def orders(spark):
    def order_fields(station_id, issued, recorded="31 11:59"):
        return {
            "location_id": station_id,
            "issued": at(issued),
            "recorded": at(recorded),
        }

    rows = [
        ask(11, 19.0, **order_fields(100, "30 10:00", recorded="30 12:00")),
        ask(11, 20.0, **order_fields(100, "31 11:30")),
        ask(12, 18.0, **order_fields(200, "31 11:45")),
        bid(13, 10.0, **order_fields(100, "31 10:00")),
        bid(14, 12.0, order_range="region", **order_fields(200, "31 11:58:30")),
        bid(15, 16.0, order_range="Region", **order_fields(300, "31 09:00")),
        ask(21, 6.0, type_id=2, **order_fields(100, "31 11:00")),
        bid(31, 0.0, type_id=3, **order_fields(100, "31 11:50")),
        ask(None, 5.0, type_id=3, **order_fields(100, "31 11:40")),
    ]
    return create_orders_df(spark, rows)


@pytest.fixture
def market(orders, history):
    return Market.at(orders, history, SETTINGS.station_id, NOW)


def test_station_features_include_all_snapshots(market):
    assert_same_rows(
        station_features(NOW).build(market),
        [
            (1, 19, 12, 7, 7 / 12, 5650 / 3, 120, 2, 2, 30, 1.5),
            (2, 6, None, None, None, 110, 20, 1, None, 60, None),
            (3, 5, 0, 5, None, None, None, 0, 1, 20, 10),
        ],
    )


def test_latest_books_exclude_older_snapshots(orders, history):
    features_df = station_features(NOW).build(
        Market.at(latest_books(orders), history, 100, NOW)
    )
    assert collect_rows(
        features_df.where("type_id = 1"), "marginisk", "numcompetingsellorders"
    ) == [(8, 1)]


def test_weekly_window_includes_eighth_day_at_midnight(orders, history):
    midnight = at("31 00:00")
    features_df = station_features(midnight).build(
        Market.at(orders, history, 100, midnight)
    )
    assert collect_rows(features_df.where("type_id = 1"), "volumeunitsavg1week") == [
        (100,)
    ]


def test_opportunity_scores(spark, orders, history):
    catalog_df = create_catalog_df(spark, {1: "Copper Coil", 4: "Tin Plate"})
    scores_df = opportunities.score_top_items(history, orders, catalog_df, SETTINGS)
    first, second = scores_df.orderBy("type_id").collect()
    expected = {
        "volume_1day": 150,
        "volume_7day": 100,
        "volume_30day": 82,
        "low_vol_7day": 48.333333,
        "high_vol_7day": 65,
        "limit_vol_7day": 48.333333,
        "max_buy": 16,
        "min_sell": 20,
        "margin": 0.25,
        "margin_actual": 0.181089,
        "n_active_orders": 5,
        "margin_isk_7day": 131.289525,
    }
    assert {name: first[name] for name in expected} == pytest.approx(expected)
    assert (first.type_name, second.type_name) == ("Copper Coil", None)
    assert (second.limit_vol_7day, second.min_sell, second.margin_isk_7day) == (
        -5,
        6,
        None,
    )


def test_scores_respect_custom_settings(spark, orders, history):
    settings = replace(SETTINGS, top_n=1, horizons=(3,), fees=Fees(broker=0, tax=0))
    scores_df = opportunities.score_top_items(
        history, orders, create_catalog_df(spark, {}), settings
    )
    assert collect_rows(scores_df, "type_id", "volume_3day", "margin_actual") == [
        (1, 150, 0.25)
    ]


def test_hub_ties_resolve_to_lowest_station_id(orders):
    margins_df = quotes.hub_margins(orders, Fees()).select(
        "type_id", "hub_id", "net_return"
    )
    assert_same_rows(margins_df, [(1, 100, 0.172027), (2, 100, None), (3, 100, None)])


def test_allocates_budget_to_highest_return_first(spark):
    ask_prices = {1: 20.0, 2: 40.0, 3: 20.0, 4: 20.0, 5: 10.0}
    order_book = [
        row
        for i in ask_prices
        for row in (ask(1, ask_prices[i], type_id=i), bid(2, 10.0, type_id=i))
    ]
    history_df = create_history_df(
        spark, [day(1, 15.0, 20, type_id=type_id) for type_id in ask_prices]
    )
    settings = Settings(fees=Fees(broker=0, tax=0), budget=250)
    assert_same_rows(
        opportunities.allocate_budget(
            create_orders_df(spark, order_book), history_df, settings
        ),
        [
            (2, 1, 3, 100, 100, 300),
            (1, 2, 1, 100, 100, 100),
            (3, 3, 1, 100, 50, 50),
            (4, 4, 1, 100, 0, 0),
        ],
    )


def test_custom_features_do_not_change_standard_features(market):
    extended_df = (
        station_features(NOW)
        .aggregate("Days", "history", F.count("*"))
        .register(
            "Units",
            lambda market_data: market_data.asks.groupBy("type_id").sum("volume"),
        )
        .derive("UnitsPerDay", F.col("units") / F.col("days"))
        .build(market)
    )
    added_columns = ["days", "units", "unitsperday"]
    assert_same_rows(
        extended_df.select("type_id", *added_columns),
        [(1, 6, 20, 20 / 6), (2, 2, 10, 5), (3, None, 10, None), (4, 1, None, None)],
    )
    standard_df = station_features(NOW).build(market)
    assert_same_rows(extended_df.where("type_id < 4").drop(*added_columns), standard_df)


def test_invalid_feature_definitions_raise_descriptive_errors(market):
    with pytest.raises(ValueError, match="taken"):
        station_features(NOW).derive("MarginISK", F.lit(1))
    with pytest.raises(ValueError, match="source"):
        FeatureSet().aggregate("n", "trades", F.count("*"))
    with pytest.raises(ValueError, match="one value"):
        FeatureSet().register(
            "everything", lambda market_data: market_data.orders
        ).build(market)
    duplicate_key_features = FeatureSet().register(
        "price", lambda market_data: market_data.asks.select("type_id", "price")
    )
    with pytest.raises(SparkRuntimeException, match="several values"):
        duplicate_key_features.build(market).collect()


def test_row_rules_support_column_expressions_and_pandas_udfs(history):
    output_schema = "width double, is_flat boolean"

    def native_rule(low, high):
        return {"width": high - low, "is_flat": high == low}

    @F.pandas_udf(output_schema)
    def pandas_rule(low: pd.Series, high: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"width": high - low, "is_flat": high == low})

    native_df, udf_df = (
        apply_row_rule(history, rule, ["low_price", "high_price"], output_schema)
        for rule in (native_rule, pandas_rule)
    )
    assert_same_rows(native_df, udf_df)
    assert collect_rows(native_df.where("is_flat"), "volume", "width") == [(60, 0)]
