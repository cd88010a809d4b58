"""Tests for price smoothing, correlation and sigma clipping, checked against plain Python results."""

import math
import random
import statistics
from itertools import accumulate

import pyarrow as pa
import pytest

from spreadscout.operators import correlations, prices
from spreadscout.operators.fair_prices import clipped_fair_prices
from spreadscout.session import ROWS_PER_TASK_KEY
from tests.samples import TODAY, ask, day, create_history_df, create_orders_df
from tests.support import assert_same_rows, collect_rows, session_conf


def make_price_history(type_id, daily_prices):
    """Build one history row per price, on consecutive days ending today."""
    return [
        day(len(daily_prices) - i - 1, price, type_id=type_id)
        for i, price in enumerate(daily_prices)
    ]


def test_exponential_smoothing_stays_accurate_over_ten_years(spark):
    rng = random.Random(5)
    daily_prices = [10 ** rng.uniform(-2, 9) for _ in range(3650)]
    smoothed_df = prices.smoothed_prices(
        create_history_df(spark, make_price_history(1, daily_prices)), 2, 400
    )
    for col_name, alpha in [("fast_price", 2 / 3), ("slow_price", 2 / 401)]:
        expected = [daily_prices[0]]
        for price in daily_prices[1:]:
            expected.append(alpha * price + (1 - alpha) * expected[-1])
        actual = [
            price
            for (price,) in collect_rows(smoothed_df.orderBy("trade_date"), col_name)
        ]
        assert actual == pytest.approx(expected, rel=1e-11)


def test_correlation_requires_nonconstant_returns_and_enough_overlapping_days(
    spark, monkeypatch
):
    monkeypatch.setattr(correlations, "_ITEMS_PER_MATRIX", 1)
    rng = random.Random(6)
    base_returns = [rng.gauss(0, 0.05) for _ in range(25)]
    noisy_returns = [log_return + rng.gauss(0, 0.01) for log_return in base_returns]

    def returns_to_prices(initial_price, log_returns):
        return [
            initial_price * math.exp(cumulative_return)
            for cumulative_return in accumulate(log_returns, initial=0)
        ]

    rows = [
        *make_price_history(1, returns_to_prices(1e9, base_returns)),
        *make_price_history(2, returns_to_prices(5, noisy_returns)),
        *make_price_history(3, returns_to_prices(5, base_returns[-19:])),
        *make_price_history(
            4, returns_to_prices(5, [-log_return for log_return in base_returns])
        ),
        # Items 5 and 6 have the same constant return (zero variance); item 5 is a leader.
        *make_price_history(5, returns_to_prices(1e8, [0.01] * 25)),
        *make_price_history(6, returns_to_prices(3, [0.01] * 25)),
    ]
    correlations_df = correlations.return_correlations(
        create_history_df(spark, rows), TODAY, n_leaders=2
    )
    assert_same_rows(
        correlations_df,
        [(2, 1, 25, statistics.correlation(base_returns, noisy_returns))],
    )


def test_correlation_groups_are_connected_components(spark):
    edges = pa.table(
        {
            "type_id": [7, 7, 8, 8, 9, 9, 3, 50],
            "leader_id": [40, 30, 20, 10, 20, 30, 40, 60],
        }
    )
    groups_df = correlations.correlation_groups(spark.createDataFrame(edges))
    large_component = [(type_id, 3, 8) for type_id in (3, 7, 8, 9, 10, 20, 30, 40)]
    assert_same_rows(groups_df, [*large_component, (50, 50, 2), (60, 50, 2)])


def reference_sigma_clip(values):
    retained, n_passes = values, 0
    while True:
        log_values = [math.log(value) for value in retained]
        mean, threshold = (
            statistics.fmean(log_values),
            3 * statistics.pstdev(log_values) + 1e-6,
        )
        inliers = [
            value for value in retained if abs(math.log(value) - mean) <= threshold
        ]
        if inliers == retained:
            return (
                len(values),
                len(retained),
                n_passes,
                math.exp(mean),
                min(retained),
                max(retained),
            )
        retained, n_passes = inliers, n_passes + 1


@pytest.mark.parametrize("rows_per_task", ["1000000", "20"])
def test_sigma_clipping_matches_reference_regardless_of_rows_per_task(
    spark, rows_per_task
):
    rng = random.Random(7)
    ask_prices = {
        1: [rng.randint(900, 1100) / 100 for _ in range(300)]
        + [0.01, 14.0, 90.0, 1e4, 1e12],
        2: [rng.randint(90, 110) / 7 for _ in range(200)],
        3: [0.1] * 30 + [1e6],
        4: [2.5],
    }
    rows = [
        ask(1, price, type_id=type_id)
        for type_id in ask_prices
        for price in [*ask_prices[type_id], 0.0, None]
    ]
    expected = [
        (type_id, *reference_sigma_clip(values))
        for type_id, values in ask_prices.items()
    ]
    assert expected[0][3] >= 3
    with session_conf(spark, {ROWS_PER_TASK_KEY: rows_per_task}):
        fair_prices_df = clipped_fair_prices(
            create_orders_df(spark, [*rows, ask(1, 0.0, type_id=5)])
        )
        assert_same_rows(fair_prices_df, expected)
