"""Tests for the models: fallbacks, data leakage, reproducibility and feature values."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from spreadscout.functions.times import timestamp_ntz_literal
from spreadscout.models import fills, segments, volume
from spreadscout.queries.trials import create_scratch_run
from tests.samples import (
    TODAY,
    ask,
    at,
    day,
    date_days_ago,
    create_history_df,
    create_orders_df,
)
from tests.support import assert_same_rows, collect_rows, run_sql, collect_sorted_values


@pytest.fixture
def sample(spark, data_root):
    return create_scratch_run(spark, str(data_root / "sf0.01"))


def test_forecast_falls_back_to_average_when_history_is_short(spark):
    rows = [
        day(9, 1.0, 500, recorded=at("25 00:00")),
        day(9, 1.0, 3),
        day(8, 1.0, 15),
        day(7, 1.0, 4),
        day(9, 1.0, 0, type_id=2),
        day(7, 1.0, 6, type_id=3),
    ]
    history_df = create_history_df(spark, rows)
    forecast_df = volume.forecast(
        history_df, volume.fit(history_df, date_days_ago(8)), date_days_ago(8)
    )
    expected = [
        (1, date_days_ago(days_ago), 7, 7, 4 if days_ago == 7 else None)
        for days_ago in range(1, 8)
    ]
    assert_same_rows(forecast_df, expected)


def test_fill_probabilities_have_no_leakage_from_later_snapshots(spark, data_root):
    orders_df = create_scratch_run(
        spark, str(data_root / "sf0.001")
    ).warehouse.orders.read()
    cutoff = at("29 00:00")
    is_future = F.col("recorded") >= timestamp_ntz_literal(at("30 00:00"))
    perturbed_df = orders_df.withColumns(
        {
            name: F.when(is_future, 1).otherwise(F.col(name))
            for name in ("price", "volume")
        }
    )

    def predict_fill_probabilities(df):
        examples_df = fills.build_examples(df)
        predictions_df = fills.predict(
            examples_df, fills.fit(examples_df, cutoff), cutoff
        )
        return sorted(collect_rows(predictions_df.filter(~is_future).drop("filled")))

    assert (
        predict_fill_probabilities(orders_df)
        == predict_fill_probabilities(perturbed_df.repartition(3))
        != []
    )


def test_fill_model_fits_without_positive_labels(spark):
    rows = [
        ask(1, None, volume=None, recorded=at(f"{day_of_month} 06:00"))
        for day_of_month in range(26, 31)
    ]
    examples_df = fills.build_examples(create_orders_df(spark, rows))
    predictions_df = fills.predict(
        examples_df, fills.fit(examples_df, at("29 00:00")), at("29 00:00")
    )
    assert collect_sorted_values(predictions_df, "fill_probability") == [
        pytest.approx(0, abs=0.01)
    ]


def test_segment_features_match_reference_sql(sample, data_root):
    sql = """
        SELECT type_id, ln(avg(avg_price * volume)), ln(avg(avg_price)), count(DISTINCT trade_date)
        FROM market_history
        WHERE trade_date BETWEEN '2024-01-01' AND '2024-01-31' AND avg_price > 0 AND volume > 0
        GROUP BY type_id"""
    profiles_df = segments.build_item_profiles(sample.warehouse.history.read(), TODAY)
    _, expected = run_sql(sql, data_root / "sf0.01")
    assert_same_rows(
        profiles_df.select("type_id", *segments.PROFILE_FEATURES), expected
    )


def test_identical_items_share_a_segment(spark):
    rows = [day(1, 5.0, type_id=type_id) for type_id in (1, 2, 3)] + [
        day(1, None, type_id=4)
    ]
    profiles_df = segments.build_item_profiles(create_history_df(spark, rows), TODAY)
    segmented_df = profiles_df.select("type_id", segments.fit(profiles_df).segment())
    assert_same_rows(segmented_df, [(1, 0), (2, 0), (3, 0)])
