"""Compare approximate queries with exact counts on the sample data."""

import pytest

from spreadscout.operators import sketches
from tests.samples import HOME_STATION_ID, ask, at, date_days_ago, create_orders_df
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.1"


def test_quantile_sketches_for_hot_key_are_tree_merged(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 3)
    ids_df = spark.range(200_000, numPartitions=10)
    orders_df = ids_df.selectExpr("1L AS type_id", "true AS buy", "double(id) AS price")
    ((_, _, count, *quantiles),) = collect_rows(sketches.price_quantiles(orders_df))
    assert count == 200_000 and quantiles == pytest.approx(
        [10_000, 100_000, 190_000], abs=2000
    )


def test_sketches_handle_null_ids_and_prices(spark):
    earlier_orders = [
        ask(1, 0.0, recorded=at("25 00:00")),
        ask(2, 0.0, recorded=at("24 23:59")),
    ]
    orders_df = create_orders_df(spark, [ask(None, None), *earlier_orders])
    today_df = sketches.approx_distinct_orders(orders_df).filter(
        "capture_date = '2024-01-31'"
    )
    assert_same_rows(today_df, [(HOME_STATION_ID, date_days_ago(0), 1, 0, 1, 1)])
    assert_same_rows(sketches.price_quantiles(orders_df), [(1, False, 2, 0, 0, 0)])
    assert_same_rows(
        sketches.heavy_hitter_books(orders_df), [(1, HOME_STATION_ID, 3, 3)]
    )
