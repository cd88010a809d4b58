"""Compare queries with reference SQL on small random tables with ties, duplicates, nulls and zeros."""

import random
from datetime import timedelta

import pytest

from spreadscout import Settings, schemas
from tests.samples import (
    HOME_STATION_ID,
    at,
    day,
    date_days_ago,
    append_landing_parquet,
    order,
    trade,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    run_selected_queries,
    session_conf,
)
from tests.test_queries_match_sql import REFERENCE_SQL

STORED_TABLE_QUERIES = [
    name for name, sql in REFERENCE_SQL.items() if "_files" not in sql
]

SKEWED_ITEM_ID = Settings().item_id
ITEM_IDS = [SKEWED_ITEM_ID, *range(1, 12), 2**62]
ITEM_WEIGHTS = [60, 30, 20, 20, 10, 10, 5, 2, 1, 1, 0.3, 0.3, 5]


def generate_edge_case_orders(rng):
    def pick(*options):
        return rng.choice(options)

    snapshot_times = [
        "23 08:00",
        "24 00:00",
        "27 23:59",
        "30 06:00",
        "31 06:00",
        "31 12:30",
    ]
    for type_id in rng.choices(ITEM_IDS, ITEM_WEIGHTS, k=900):
        yield order(
            pick(None, *range(14)),
            pick(True, False),
            pick(
                None, 0.0, 9.5, 9.5, 10.0, 12.25, 14.0, 18.5, rng.randint(1, 4000) / 100
            ),
            type_id=type_id,
            volume=pick(None, 0, 1, 5, 5, 40, 700),
            order_range=pick(None, "region", "Region", "station"),
            issued=pick(None, at("22 10:00:01.250"), at("31 12:10")),
            location_id=pick(HOME_STATION_ID, HOME_STATION_ID, 7, 2**40),
            recorded=at(pick(*snapshot_times)),
        )
    yield order(1, True, 5.0, type_id=10, recorded=at("31 13:00"))
    yield order(2, False, 9.0, type_id=10, recorded=at("31 13:00"))


def generate_edge_case_history(rng):
    for index, type_id in enumerate(rng.choices(ITEM_IDS, ITEM_WEIGHTS[::-1], k=900)):
        yield day(
            date_days_ago(rng.randint(-2, 45)),
            rng.choice([None, 0.0, 8.0, 8.0, 12.5, 15.0, 15.0, 16.25, 31.0]),
            rng.choice([None, 0, 3, 20, 45, 160]),
            type_id=type_id,
            low_price=rng.choice([None, 8.0, 8.0, 12.0, 16.0]),
            high_price=rng.choice([None, 12.0, 16.0, 16.0]),
            recorded=at("30 00:00") + timedelta(minutes=index),
        )


def generate_edge_case_ledger(rng):
    for txn_id, type_id in enumerate(rng.choices(ITEM_IDS, ITEM_WEIGHTS, k=400)):
        yield trade(
            txn_id,
            rng.choice([None, "Buy", *["buy", "sell"] * 5]),
            rng.choice([None, 0, -1, 1, 2, 2, 4, 4, 50]),
            rng.choice([None, 0.0, 9.5, 9.5, 11.0, 12.25, 40.0]),
            typeid=type_id,
            clientid=rng.choice([None, *range(5)]),
            stationid=rng.choice([None, HOME_STATION_ID, 7, 8]),
            transactiondatetime=at("23 06:00")
            + timedelta(minutes=30 * rng.randint(0, 60)),
        )


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(4)
    watchlist_rows = [
        {"type_id": type_id, "list_name": "turnover"}
        for type_id in (1, 2, 99, SKEWED_ITEM_ID)
    ]
    for table_name, schema, rows in [
        ("market_orders", schemas.ORDERS, list(generate_edge_case_orders(rng))),
        ("market_history", schemas.HISTORY, list(generate_edge_case_history(rng))),
        ("wallet_ledger", schemas.LEDGER, list(generate_edge_case_ledger(rng))),
        (
            "watchlist",
            schemas.WATCHLIST,
            [*watchlist_rows, {"type_id": 3, "list_name": "Turnover"}],
        ),
    ]:
        append_landing_parquet(data_dir, table_name, schema, rows)
        append_landing_parquet(data_dir, table_name, schema, rows[::7] + rows[:1] * 100)
    append_landing_parquet(
        data_dir,
        "item_types",
        schemas.CATALOG,
        [{"type_id": 1, "type_name": "Copper Coil"}],
    )
    return data_dir


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir):
    with session_conf(spark, LARGE_DATA_CONF):
        return run_selected_queries(request, spark, odd_dir)


@pytest.mark.parametrize("name", STORED_TABLE_QUERIES)
def test_query_matches_reference_sql_on_edge_case_tables(outcomes, odd_dir, name):
    assert_matches_sql(outcomes[name].result(), REFERENCE_SQL[name], odd_dir)
