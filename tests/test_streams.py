"""Streaming tests for late and duplicate data across micro-batches, and failures between writes.

The input files are synthetic, and some are deliberately corrupted.
"""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spreadscout import Settings, schemas
from spreadscout.plans import loading, upkeep
from spreadscout.queries import QUERIES
from spreadscout.streaming import batches, files, orders, trades
from spreadscout.streaming.batches import Pace
from tests.samples import (
    HOME_STATION_ID,
    ask,
    at,
    bid,
    make_order_book_json,
    write_landing_file,
    append_landing_parquet,
    create_ledger_df,
    make_order_record,
    create_orders_df,
    make_wallet_json,
    trade,
)
from tests.support import Stopped, assert_same_rows, collect_rows, collect_sorted_values


@pytest.fixture
def stop_after_batch(monkeypatch):
    """Return a function that fails the next batch after its writes, before Spark commits it."""
    original_start_batches = batches.start_batches

    def start_failing_batches(
        stream_df, warehouse, name, process_batch, trigger_config
    ):
        def process_then_fail(batch_df, commit_id):
            process_batch(batch_df, commit_id)
            raise Stopped

        monkeypatch.setattr(batches, "start_batches", original_start_batches)
        return original_start_batches(
            stream_df, warehouse, name, process_then_fail, trigger_config
        )

    return lambda: monkeypatch.setattr(batches, "start_batches", start_failing_batches)


@pytest.fixture
def warehouse_dir(warehouse):
    Path(warehouse.root).mkdir()
    return Path(warehouse.root)


def run_until_stopped(start_query):
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start_query().awaitTermination()


def list_file_partitions(table):
    return sorted(Path(file).parent.name for file in table.read().inputFiles())


@pytest.fixture
def two_busy_days(warehouse_dir):
    """Write one trade every 30 minutes for two days, each for a different item."""
    rows = [
        trade(minute, "buy", 1, 5.0, typeid=minute)
        for minute in range(0, 2 * 24 * 60, 30)
    ]
    append_landing_parquet(warehouse_dir, "wallet_ledger", schemas.LEDGER, rows)


@pytest.fixture
def odd_trades(warehouse_dir):
    """Write three ledger files that cover edge cases.

    The first has nulls and duplicates, the second is empty, and the third repeats the
    trades from the first and adds one with a reused transaction ID.
    """
    rows = [
        trade(1, "buy", 2, 5.0),
        trade(2, "buy", 3, 6.0, typeid=None),
        trade(3, "sell", 4, 7.0, typeid=2, transactiondatetime=None),
        trade(4, None, 1, 1.0),
        trade(5, "buy", 1, None),
    ]
    reused_id_trade = trade(1, "buy", 1, 4.0, transactiondatetime=at("20 00:31"))
    for file_rows in (rows * 2, [], [*rows, reused_id_trade]):
        append_landing_parquet(
            warehouse_dir, "wallet_ledger", schemas.LEDGER, file_rows
        )


def test_order_files_are_appended_exactly_once(
    run, warehouse, landing_dir, stop_after_batch
):
    def start_query():
        return files.follow_order_files(run.landing, warehouse, Pace(files_per_batch=2))

    write_landing_file(
        landing_dir,
        "market_orders/a/orders_1.json",
        make_order_book_json(*[make_order_record(1)] * 2),
    )
    write_landing_file(landing_dir, "market_orders/a/orders_2.json", "[{")
    stop_after_batch()
    run_until_stopped(start_query)
    # This file arrives late: it is weeks older than the previous files.
    write_landing_file(
        landing_dir,
        "market_orders/b/orders_1.json",
        make_order_book_json(make_order_record(1)),
        "02 08:00",
    )
    query = start_query()
    query.awaitTermination()
    assert warehouse.orders.version().commits == {f"order_files/{query.id}": 1}
    recorded_times = collect_sorted_values(warehouse.orders.read(), "recorded")
    assert recorded_times == [at("02 08:00"), at("31 11:30"), at("31 11:30")]
    assert warehouse.quarantine("order_files").read().count() == 1


def test_wallet_trades_are_appended_exactly_once(
    spark, run, warehouse, landing_dir, stop_after_batch
):
    def start_query():
        return files.follow_wallet_files(run.landing, warehouse)

    warehouse.ledger.replace(
        create_ledger_df(spark, [trade(n, "buy", 1, 1.0) for n in (2, 2, 5)])
    )
    write_landing_file(landing_dir, "market_txns/a.xml", make_wallet_json(2, 3, 6, 6))
    stop_after_batch()
    run_until_stopped(start_query)
    write_landing_file(landing_dir, "market_txns/b.xml", make_wallet_json(1, 6))
    start_query().awaitTermination()
    assert collect_sorted_values(warehouse.ledger.read(), "transactionid") == [
        1,
        2,
        2,
        3,
        5,
        6,
    ]


def test_hub_margins_handle_split_and_late_snapshots(
    warehouse, warehouse_dir, stop_before, stop_after_batch
):
    def start_query():
        return orders.follow_hub_margins(warehouse.orders, warehouse, Settings())

    def append_orders(*rows):
        append_landing_parquet(warehouse_dir, "market_orders", schemas.ORDERS, rows)

    append_orders(
        ask(1, 9.0), bid(2, 4.0), ask(3, 8.0, location_id=7), bid(4, 1.0, type_id=2)
    )
    start_query().awaitTermination()
    append_orders(
        ask(3, 8.0, location_id=7),
        bid(5, 99.0, recorded=at("31 05:00")),
        ask(6, 3.0, type_id=2, recorded=at("31 11:30")),
    )
    stop_before("live_station_totals/")
    run_until_stopped(start_query)
    stop_after_batch()
    run_until_stopped(start_query)
    start_query().awaitTermination()
    assert_same_rows(
        orders.live_hub_margins(warehouse).read(),
        [
            (1, at("31 11:00"), 4, 7, 4, 8, (8 * 0.962 - 4 * 1.026) / 4 * 1.026),
            (2, at("31 11:30"), 1, HOME_STATION_ID, None, 3, None),
        ],
    )


def test_late_rows_update_and_retract_alerts(warehouse, warehouse_dir, stop_before):
    def start_query():
        return orders.follow_undercuts(warehouse.orders, warehouse, Settings())

    def append_quotes(*quotes):
        rows = [
            make_order(1, price, recorded=at(f"31 0{hour}:00"))
            for make_order, hour, price in quotes
        ]
        append_landing_parquet(warehouse_dir, "market_orders", schemas.ORDERS, rows)

    def collect_alerts():
        alerts_df = orders.undercut_alerts(warehouse).read()
        return sorted(collect_rows(alerts_df, "buy", "previous_price", "best_price"))

    append_quotes(
        (ask, 1, 10.0), (ask, 3, 9.0), (ask, 4, 0.0), (bid, 1, 4.0), (bid, 3, 6.0)
    )
    start_query().awaitTermination()
    assert collect_alerts() == [(False, 10, 9), (True, 4, 6)]
    append_quotes((ask, 2, 8.0), (ask, 3, 9.5), (bid, 1, 5.0), (bid, 4, 6.0))
    stop_before("home_quotes/")
    run_until_stopped(start_query)
    start_query().awaitTermination()
    assert collect_alerts() == [(False, 10, 8), (True, 5, 6)]


def test_hourly_bars_deduplicate_trades(warehouse, warehouse_dir, stop_after_batch):
    def start_query():
        return trades.follow_hourly_bars(
            warehouse.ledger, warehouse, Pace(files_per_batch=1)
        )

    first_batch = [
        trade(30, "buy", 2, 5.0),
        trade(60, "buy", 1, 7.0),
        trade(31, "buy", None, 5.0),
    ]
    append_landing_parquet(warehouse_dir, "wallet_ledger", schemas.LEDGER, first_batch)
    append_landing_parquet(
        warehouse_dir,
        "wallet_ledger",
        schemas.LEDGER,
        [first_batch[0], trade(10, "buy", 3, 6.0)],
    )
    stop_after_batch()
    run_until_stopped(start_query)
    start_query().awaitTermination()
    assert_same_rows(
        trades.hourly_bars(warehouse).read().drop("last_trade"),
        [
            (1, "buy", at("20 00:00"), 2, 5, 28, 5, 6, 5),
            (1, "buy", at("20 01:00"), 1, 1, 7, 7, 7, 7),
        ],
    )


def test_hourly_bars_batch_writes_one_file_per_date_partition(warehouse, two_busy_days):
    trades.follow_hourly_bars(warehouse.ledger, warehouse).awaitTermination()
    bars_table = trades.hourly_bars(warehouse)
    assert list_file_partitions(bars_table) == ["date=2024-01-20", "date=2024-01-21"]
    assert collect_sorted_values(bars_table.read(), "n_trades") == [1] * 96


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_hourly_bars_keep_null_keys_and_reused_ids(
    warehouse, odd_trades, files_per_batch
):
    trigger_config = Pace(files_per_batch=files_per_batch)
    trades.follow_hourly_bars(
        warehouse.ledger, warehouse, trigger_config
    ).awaitTermination()
    assert_same_rows(
        trades.hourly_bars(warehouse).read().drop("last_trade"),
        [
            (1, "buy", at("20 00:00"), 2, 3, 14, 4, 5, 4),
            (None, "buy", at("20 00:00"), 1, 3, 18, 6, 6, 6),
            (2, "sell", None, 1, 4, 28, 7, 7, 7),
        ],
    )


def test_late_trade_merges_two_sessions(warehouse, warehouse_dir, stop_after_batch):
    def start_query():
        return trades.follow_sessions(warehouse.ledger, warehouse)

    def append_trades(*minutes):
        rows = [
            trade(minute, "sell" if minute == 130 else "buy", 2, 1.0)
            for minute in minutes
        ]
        append_landing_parquet(warehouse_dir, "wallet_ledger", schemas.LEDGER, rows)

    append_trades(1, 100, 160, 191)
    start_query().awaitTermination()
    assert trades.trading_sessions(warehouse).read().count() == 4
    append_trades(130, 160)
    stop_after_batch()
    run_until_stopped(start_query)
    append_trades(90, 130)
    start_query().awaitTermination()
    assert_same_rows(
        trades.trading_sessions(warehouse).read(),
        [
            (1, at("20 00:01"), at("20 00:01"), 1, 2, 0),
            (1, at("20 01:30"), at("20 02:40"), 4, 6, 2),
            (1, at("20 03:11"), at("20 03:11"), 1, 2, 0),
        ],
    )


def test_sessions_batch_writes_one_file_per_date_partition(warehouse, two_busy_days):
    trades.follow_sessions(warehouse.ledger, warehouse).awaitTermination()
    sessions_table = trades.trading_sessions(warehouse)
    assert list_file_partitions(sessions_table) == [
        "date=2024-01-20",
        "date=2024-01-21",
    ]
    assert collect_sorted_values(sessions_table.read(), "n_trades") == [1] * 96


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_sessions_keep_null_keys_and_reused_ids(warehouse, odd_trades, files_per_batch):
    trigger_config = Pace(files_per_batch=files_per_batch)
    trades.follow_sessions(
        warehouse.ledger, warehouse, trigger_config
    ).awaitTermination()
    assert_same_rows(
        trades.trading_sessions(warehouse).read(),
        [
            (1, at("20 00:01"), at("20 00:31"), 2, 3, 0),
            (None, at("20 00:02"), at("20 00:02"), 1, 3, 0),
            (2, None, None, 1, 0, 4),
        ],
    )


def test_live_margins_reflect_batch_loads_and_compactions(
    run, warehouse, warehouse_dir, landing_dir, stop_before
):
    def refresh_order_counts():
        orders.follow_hub_margins(
            warehouse.orders, warehouse, Settings()
        ).awaitTermination()
        return dict(
            collect_rows(
                orders.live_hub_margins(warehouse).read(), "type_id", "n_orders"
            )
        )

    def write_order_book(type_id):
        book_json = make_order_book_json(
            make_order_record(1, type_id), make_order_record(2, type_id)
        )
        write_landing_file(
            landing_dir, f"market_orders/p/orders_{type_id}.json", book_json
        )

    append_landing_parquet(
        warehouse_dir, "market_orders", schemas.ORDERS, [ask(1, 9.0)]
    )
    write_order_book(2)
    stop_before("market_orders/")
    with pytest.raises(Stopped):
        loading.load_orders(run)
    assert refresh_order_counts() == {1: 1}
    loading.load_orders(run)
    write_order_book(3)
    upkeep.compact_orders(run)
    assert refresh_order_counts() == {1: 1, 2: 2, 3: 2}
    warehouse.orders.append(create_orders_df(warehouse.spark, [ask(1, 9.0, type_id=4)]))
    recomputed_df = QUERIES["stream_hub_margins"](warehouse.spark, warehouse.root)
    assert dict(collect_rows(recomputed_df, "type_id", "n_orders")) == {
        1: 1,
        2: 2,
        3: 2,
        4: 1,
    }


def test_live_bars_read_ledger_written_only_by_batch_loads(run, warehouse, landing_dir):
    write_landing_file(landing_dir, "market_txns/a.xml", make_wallet_json(1, 2))
    loading.sync_ledger(run)
    trades.follow_hourly_bars(warehouse.ledger, warehouse).awaitTermination()
    write_landing_file(landing_dir, "market_txns/b.xml", make_wallet_json(2, 3))
    loading.sync_ledger(replace(run, run_id="second"))
    upkeep.compact_ledger(run)
    trades.follow_hourly_bars(warehouse.ledger, warehouse).awaitTermination()
    assert collect_sorted_values(trades.hourly_bars(warehouse).read(), "n_trades") == [
        3
    ]


def test_batch_and_stream_loads_match_for_mixed_landing_formats(
    spark, run, warehouse, landing_dir
):
    def make_book_file(pull_id, order_id):
        return f"market_orders/{pull_id}/orders_1.json", make_order_book_json(
            make_order_record(order_id)
        )

    def write_as_parquet(*book_files):
        rows = [
            {"file_path": path, "body": body, "modified_at": modified_at}
            for path, body in book_files
        ]
        append_landing_parquet(landing_dir, "order_files", schemas.FILES, rows)

    modified_at = at("31 11:30:45")
    write_landing_file(landing_dir, *make_book_file("a", 1))
    files.follow_order_files(run.landing, warehouse).awaitTermination()
    write_as_parquet(
        make_book_file("a", 1), make_book_file("b", 2), make_book_file("c", 3)
    )
    for raw_file in [
        make_book_file("c", 3),
        make_book_file("d", 4),
        make_book_file("_e", 5),
        ("market_orders/f/orders_1.json", ""),
    ]:
        write_landing_file(landing_dir, *raw_file)
    files.follow_order_files(run.landing, warehouse).awaitTermination()
    assert collect_sorted_values(warehouse.orders.read(), "order_id") == [1, 2, 3, 4, 5]
    batch_df = QUERIES["load_order_files"](spark, str(landing_dir)).drop("escrow")
    assert_same_rows(warehouse.orders.read().drop("extra_fields"), batch_df)
    rejected_df = warehouse.quarantine("order_files").read()
    assert collect_rows(rejected_df, "modified_at", "n_bytes", "reason") == [
        (modified_at, 0, "document")
    ]
