"""Tests for batch jobs on synthetic landing files, covering malformed input, resumes and reruns."""

import csv
import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from spreadscout import Run, Settings, schemas
from spreadscout.plans import (
    documents,
    loading,
    publishing,
    station,
    upkeep,
    watchlists,
)
from spreadscout.queries import QUERIES
from spreadscout.sources import filesystem
from tests.samples import (
    ask,
    at,
    make_order_book_json,
    create_catalog_df,
    day,
    date_days_ago,
    create_history_df,
    make_history_record,
    make_items_json,
    write_landing_file,
    create_ledger_df,
    make_order_record,
    create_orders_df,
    make_wallet_json,
    trade,
    create_watchlist_df,
)
from tests.support import Stopped, assert_same_rows, collect_rows, collect_sorted_values


def read_exported_records(export):
    """Read the CSV records at the export's current path, preserving file and row order."""
    part_files = sorted(Path(export.current_path.removeprefix("file:")).glob("*.csv"))
    return [
        record
        for part_file in part_files
        for record in csv.DictReader(part_file.read_text().splitlines())
    ]


def run_with_interruptions(job, run, stop_before, steps):
    """Interrupt the job before each step, resuming it with `now` set a month later."""
    for step in steps:
        stop_before(step)
        with pytest.raises(Stopped):
            job(run)
        resume_settings = Settings(now=datetime(2024, 3, 1))
        run = Run.resumed(run.run_id, run.landing, run.warehouse, resume_settings)
    job(run)


@pytest.fixture
def pulls(spark, warehouse, landing_dir):
    """Seed the ledger with IDs 1, 2 and 5, and write wallet files whose name and mtime orders differ."""
    warehouse.ledger.replace(
        create_ledger_df(spark, [trade(txn_id, "buy", 1, 1.0) for txn_id in (1, 2, 5)])
    )
    write_landing_file(
        landing_dir, "market_txns/c.xml", make_wallet_json(2, 3, 7, 7), "31 08:00"
    )
    write_landing_file(
        landing_dir,
        "market_txns/d.xml",
        make_wallet_json(99, {"price": "n/a"}),
        "31 08:30",
    )
    write_landing_file(
        landing_dir, "market_txns/a.xml", make_wallet_json(6, 7, 8), "31 09:00"
    )
    write_landing_file(
        landing_dir, "market_txns/b.xml", make_wallet_json(8, 8, 9), "31 09:00"
    )


@pytest.mark.usefixtures("pulls")
def test_high_water_mark_load_drops_late_arriving_trades(run, warehouse):
    initial_version = warehouse.ledger.version()
    loading.load_transactions(run)
    loading.load_transactions(replace(run, run_id="second"))
    appended_df = warehouse.ledger.read(since=initial_version).select(
        "transactionid", "high_water"
    )
    assert_same_rows(appended_df, [(7, 5), (7, 5), (8, 7), (9, 8)])


@pytest.mark.usefixtures("pulls")
def test_sync_ledger_loads_late_arriving_trades_from_earliest_file(run, warehouse):
    loading.sync_ledger(run)
    loading.sync_ledger(replace(run, run_id="second"))
    upkeep.compact_ledger(run)
    assert collect_sorted_values(warehouse.ledger.read(), "transactionid") == [
        1,
        2,
        3,
        5,
        6,
        7,
        7,
        8,
        9,
    ]
    assert len(warehouse.ledger.version().folders) == 1


def test_station_job_resumes_without_duplicating_rows(
    run, warehouse, landing_dir, stop_before
):
    write_landing_file(
        landing_dir,
        "market_history/history_1.json",
        make_items_json(make_history_record()),
    )
    write_landing_file(
        landing_dir,
        "market_orders/p/orders_1.json",
        make_order_book_json(make_order_record(1)),
    )
    write_landing_file(landing_dir, "market_orders/p/orders_2.json", "[{")
    write_landing_file(landing_dir, "market_txns/a.xml", make_wallet_json(4, 4))
    for step in ["market_orders/", "load_orders.done", "station_features/"]:
        stop_before(step)
        with pytest.raises(Stopped):
            station.station_job(run)
    station.station_job(run)
    station.station_job(run)

    features_table = warehouse.table(station.STATION_FEATURES)
    assert collect_rows(
        features_table.read(), "numcompetingsellorders", "volumeiskavg1week"
    ) == [(1, 1250)]
    assert collect_sorted_values(warehouse.ledger.read(), "transactionid") == [4, 4]
    assert collect_rows(warehouse.quarantine("order_files").read(), "body") == [("[{",)]
    assert features_table.version().number == warehouse.history.version().number == 1


def test_new_run_overwrites_history_and_appends_orders(
    spark, run, warehouse, landing_dir
):
    warehouse.history.replace(create_history_df(spark, [day(1, 5.0, type_id=9)]))
    warehouse.orders.replace(create_orders_df(spark, [ask(1, 12.0)]))
    write_landing_file(
        landing_dir,
        "market_history/history_1.json",
        make_items_json(make_history_record()),
    )
    write_landing_file(
        landing_dir,
        "market_orders/p/orders_1.json",
        make_order_book_json(make_order_record(1)),
    )
    loading.load_market_data(run)
    assert collect_rows(warehouse.history.read(), "type_id", "volume_isk") == [
        (1, 1250)
    ]
    assert collect_sorted_values(warehouse.orders.read(), "recorded") == [
        at("31 11:00"),
        at("31 11:30"),
    ]


def test_strict_validation_fails_even_after_lenient_validation(
    run, warehouse, landing_dir
):
    write_landing_file(landing_dir, "market_sides/buy/1.json", "é")
    write_landing_file(landing_dir, "market_txns/a.xml", make_wallet_json(1))
    loading.validate_files(run)
    with pytest.raises(loading.RejectedFilesError, match="1 files"):
        loading.validate_files(run, strict=True)
    rejected_df = warehouse.quarantine(loading.REJECTED_FILES).read()
    assert collect_rows(rejected_df, "source_table", "n_bytes", "body") == [
        ("side_files", 2, "é")
    ]


def test_merge_history_retains_old_dates_and_is_idempotent(
    spark, run, warehouse, landing_dir, stop_before
):
    stored_rows = [day(days_ago, 12.5, order_count=5) for days_ago in (1, 2, 9)]
    warehouse.history.replace(
        create_history_df(spark, [*stored_rows, day(3, 11.0, recorded=at("31 11:30"))])
    )
    prices = [(0, 1.0), (0, 13.0), (1, 12.5), (2, None), (3, 19.0)]
    records = (
        make_history_record(date_days_ago(days_ago), avgPrice=price)
        for days_ago, price in prices
    )
    write_landing_file(
        landing_dir, "market_history/history_1.json", make_items_json(*records)
    )
    write_landing_file(
        landing_dir,
        "market_history/10000030/1.json",
        make_items_json(make_history_record(date_days_ago(0))),
    )
    write_landing_file(
        landing_dir,
        "market_history/77/1.json",
        make_items_json(make_history_record(date_days_ago(4))),
    )
    steps = ["merge_report/", "market_history/", "merge_history.done"]
    run_with_interruptions(upkeep.merge_history, run, stop_before, steps)
    report_df = warehouse.table(upkeep.HISTORY_REPORT).read()
    stored_rows = collect_rows(warehouse.history.read())
    assert_same_rows(stored_rows, report_df.drop("outcome"))
    assert collect_rows(report_df.orderBy("trade_date"), "avg_price", "outcome") == [
        (12.5, "kept"),
        (11.0, "kept"),
        (None, "revised"),
        (12.5, "confirmed"),
        (13.0, "inserted"),
    ]
    upkeep.merge_history(replace(run, run_id="second"))
    assert_same_rows(warehouse.history.read(), stored_rows)


def test_merge_catalog_upserts_item_names(
    spark, run, warehouse, landing_dir, stop_before
):
    warehouse.catalog.replace(
        create_catalog_df(spark, {1: "Coil", 2: None, 3: "Plate", 5: None})
    )
    header = "typeID,groupID,typeName,description\n"
    newer_csv = (
        f'{header}1,7,x,\n1,7,coil,"two\n9,9,lines"\n2,7,Bolt,\n3,7,,\ntbd,7,Nut,\n'
    )
    write_landing_file(landing_dir, "lists/catalog/a.csv", newer_csv, "31 10:00")
    write_landing_file(
        landing_dir, "lists/catalog/b.csv", f"{header}1,7,Old,\n4,7,Gear,\n", "31 09:00"
    )
    steps = ["merge_report/", "item_types/", "merge_catalog.done"]
    run_with_interruptions(upkeep.merge_catalog, run, stop_before, steps)
    report_df = warehouse.table(upkeep.CATALOG_REPORT).read()
    assert_same_rows(warehouse.catalog.read(), report_df.drop("outcome"))
    assert sorted(collect_rows(report_df)) == [
        (1, "coil", "updated"),
        (2, "Bolt", "updated"),
        (3, "Plate", "unchanged"),
        (4, "Gear", "inserted"),
        (5, None, "unchanged"),
    ]
    assert collect_rows(warehouse.quarantine("list_files").read(), "text") == [
        ("tbd,7,Nut,",)
    ]


def test_order_book_is_replaced_only_by_newer_valid_file(
    spark, run, warehouse, landing_dir
):
    stored_orders = [ask(type_id, 5.0, type_id=type_id) for type_id in (1, 2, 3)]
    stale_order = ask(9, 5.0, type_id=3, recorded=at("30 11:00"))
    warehouse.orders.replace(create_orders_df(spark, [*stored_orders, stale_order]))
    for path, body, modified_at in [
        ("a/orders_1.json", make_order_book_json(make_order_record(11)), "31 11:01"),
        ("b/orders_1.json", "[", "31 11:05"),
        ("a/orders_2.json", "[]", "31 11:01"),
        (
            "a/orders_3.json",
            make_order_book_json(make_order_record(33, 3)),
            "31 11:00:59",
        ),
        ("a/orders_4.json", make_order_book_json(make_order_record(44, 4)), "20 11:00"),
    ]:
        write_landing_file(landing_dir, f"market_orders/{path}", body, modified_at)
    for run_id in ("first", "second"):
        upkeep.refresh_books(replace(run, run_id=run_id))
        assert collect_sorted_values(
            warehouse.table(upkeep.CURRENT_BOOKS).read(), "order_id"
        ) == [3, 11, 44]


def test_compaction_removes_only_exact_duplicates(spark, run, warehouse, stop_before):
    distinct_orders = [
        ask(1, 5.0),
        ask(1, 6.0),
        ask(None, None, volume=None, recorded=at("30 23:59")),
    ]
    warehouse.orders.replace(create_orders_df(spark, distinct_orders * 2))
    steps = ["compaction_report/", "000002.json", "000003.json", "compact_orders.done"]
    run_with_interruptions(upkeep.compact_orders, run, stop_before, steps)
    assert_same_rows(
        warehouse.orders.read().drop("extra_fields"),
        create_orders_df(spark, distinct_orders),
    )
    assert_same_rows(
        warehouse.table(upkeep.COMPACTION_REPORT).read(),
        [(1, date_days_ago(0), 4, 2, 1, 20), (1, date_days_ago(1), 2, 1, 1, 0)],
    )
    partition_dirs = sorted(
        Path(file).parent.name for file in warehouse.orders.read().inputFiles()
    )
    assert partition_dirs == ["capture_date=2024-01-30", "capture_date=2024-01-31"]


def test_compaction_appends_only_rows_missing_from_order_log(
    run, warehouse, landing_dir
):
    def write_order_book(batch_dir, *records, modified_at="31 11:30"):
        write_landing_file(
            landing_dir,
            f"market_orders/{batch_dir}/orders_1.json",
            make_order_book_json(*records),
            modified_at,
        )

    orders_table = warehouse.orders
    report_table = warehouse.table(upkeep.COMPACTION_REPORT)
    record_with_nulls = make_order_record(None, price=None, volume=None, range=None)
    write_order_book(
        "a",
        make_order_record(1),
        make_order_record(1),
        make_order_record(2, escrow=3.0),
        record_with_nulls,
    )
    loading.load_orders(run, extra_fields={"escrow": schemas.DOUBLE})
    load_version = orders_table.version()
    write_order_book(
        "a",
        make_order_record(1),
        record_with_nulls,
        record_with_nulls,
        {**record_with_nulls, "range": ""},
    )
    write_order_book("b", *[make_order_record(1, price=13.0, note="x")] * 2)
    write_order_book("c", make_order_record(1), modified_at="29 23:59")
    upkeep.compact_orders(run)
    append_version = orders_table.version(load_version.number + 1)
    appended_df = orders_table.read_version(
        replace(append_version, folders=append_version.folders[-1:])
    )
    assert_same_rows(
        appended_df.select(
            "order_id", "price", "order_range", "recorded", "extra_fields"
        ),
        [
            (None, None, "", at("31 11:30"), None),
            (1, 13, "region", at("31 11:30"), '{"note":"x"}'),
            (1, 12, "region", at("29 23:59"), None),
        ],
    )
    earlier_date_row = (1, date_days_ago(2), 1, 1, 1, 40)
    assert_same_rows(
        report_table.read(), [(1, date_days_ago(0), 10, 5, 1, 120), earlier_date_row]
    )
    upkeep.compact_orders(replace(run, run_id="second"))
    assert sorted(collect_rows(report_table.read(), "rows_in", "rows_kept")) == [
        (2, 1),
        (11, 5),
    ]
    assert orders_table.read().columns == [
        *schemas.ORDERS.names,
        "escrow",
        "extra_fields",
    ]
    assert collect_rows(
        orders_table.read().dropna(subset="escrow"), "order_id", "escrow"
    ) == [(2, 3.0)]


def test_turnover_list_is_exported_sorted_and_updates_watchlist(spark, run, warehouse):
    volumes = [(1, 10), (1, 10), (2, 30), (3, 30), (4, 50), (5, 15)]
    warehouse.history.replace(
        create_history_df(
            spark, [day(7, 1.0, volume, type_id=type_id) for type_id, volume in volumes]
        )
    )
    warehouse.watchlist.replace(
        create_watchlist_df(spark, turnover=[1, 2, 2], active=[1, 1])
    )
    run = replace(run, settings=Settings(min_turnover=15, turnover_statistic="mean"))
    watchlists.export_turnover_list(run)
    watchlists.update_watchlist(run)
    exported_records = read_exported_records(warehouse.export(watchlists.TURNOVER_LIST))
    assert exported_records[0] == {"type_id": "4", "volume_isk": "50.0", "typeName": ""}
    assert [row["type_id"] for row in exported_records] == ["4", "2", "3", "5"]
    expected_df = create_watchlist_df(spark, turnover=[2, 3, 4, 5], active=[1, 1])
    assert_same_rows(warehouse.watchlist.read(), expected_df)


def test_download_planning_queries_on_raw_files(spark, landing_dir):
    watchlist_df = create_watchlist_df(spark, turnover=[1, 2], active=[1, 3, 4])
    watchlist_df.write.parquet(str(landing_dir / "watchlist.parquet"))
    write_landing_file(landing_dir, "market_history/history_1.json", "")
    write_landing_file(landing_dir, "market_history/10000030/3.json", "é" * 20481)
    write_landing_file(landing_dir, "market_history/10000030/4.json", "e" * 40960)
    write_landing_file(landing_dir, "market_orders/p/orders_2.json", "[")

    def run_query(name):
        return sorted(collect_rows(QUERIES[name](spark, str(landing_dir))))

    assert run_query("active_items") == [(3, 40962)]
    assert run_query("items_not_landed") == [
        (1, "orders"),
        (1, "region_history"),
        (2, "history"),
    ]
    assert [row[-1] for row in run_query("history_download_batch")] == [
        True,
        False,
        False,
    ]


def test_land_history_round_trips_and_preserves_existing_files(
    spark, run, warehouse, landing_dir
):
    rows = [day(1, 0.1 + 0.2, 2**40), day(1, 0.1 + 0.2, 2**40), day(400, None, None)]
    skipped_rows = [day(1, 1.0, type_id=3), day(1, 1.0, type_id=9)]
    warehouse.history.replace(create_history_df(spark, rows + skipped_rows))
    warehouse.watchlist.replace(
        create_watchlist_df(spark, turnover=[1, 1, 2, 3], active=[9])
    )
    write_landing_file(landing_dir, "market_history/history_3.json", make_items_json())

    assert collect_sorted_values(documents.land_history(run), "type_id") == [1, 2]
    assert documents.land_history(run).isEmpty()
    files = sorted((landing_dir / "market_history").iterdir())
    dates = [
        [record["date"] for record in json.loads(file.read_text())["items"]]
        for file in files
    ]
    assert dates == [
        [f"{date_days_ago(days_ago)}T00:00:00" for days_ago in (400, 1, 1)],
        [],
        [],
    ]
    loading.load_history(run)
    loaded_df = warehouse.history.read().drop("recorded", "volume_isk")
    assert sorted(collect_rows(loaded_df)) == sorted(
        collect_rows(create_history_df(spark, rows).drop("recorded"))
    )


def test_land_order_books_preserves_all_records_unchanged(
    spark, run, warehouse, landing_dir
):
    warehouse.watchlist.replace(create_watchlist_df(spark, turnover=[1, 2, 3, 4]))
    buys = [
        make_order_record(2**62 + 1, note='é"]', price=None),
        make_order_record(1.5),
        "text",
        None,
    ]
    sells = [make_order_record("7", price="n/a")]
    for path, body in {
        "buy/1": make_items_json(*buys),
        "sell/1": json.dumps({"items": sells}, indent=1),
        "buy/2": make_items_json(),
        "sell/2": make_items_json(),
        "buy/3": '{"message": "busy"}',
    }.items():
        write_landing_file(landing_dir, f"market_sides/{path}.json", body)

    landed_df = documents.land_order_books(run).drop("body")
    assert sorted(collect_rows(landed_df)) == [
        (1, 4, 1, [2**62 + 1, None, None, None, 7]),
        (2, 0, 0, []),
    ]
    files = sorted((landing_dir / "market_orders" / run.run_id).iterdir())
    assert [json.loads(file.read_text()) for file in files] == [buys + sells, []]
    assert_same_rows(
        warehouse.table(documents.MISSING_ORDER_BOOKS).read(),
        [(3, "unreadable", "missing"), (4, "missing", "missing")],
    )
    assert documents.land_order_books(run).isEmpty()


def test_land_order_books_preserves_numeric_literals(
    spark, run, warehouse, landing_dir
):
    warehouse.watchlist.replace(create_watchlist_df(spark, turnover=[1]))
    record = '{"a":1234567890123456.789,"b":[1e400,-0.10],"c":"1e400 \\"2\\""}'
    for side in ("buy", "sell"):
        write_landing_file(
            landing_dir, f"market_sides/{side}/1.json", f'{{"n":1,"items":[{record}]}}'
        )
    assert collect_sorted_values(documents.land_order_books(run), "body") == [
        f"[{record},{record}]"
    ]


def test_rerun_with_different_settings_raises(run):
    station.publish_station_features(run)
    with pytest.raises(ValueError, match="station_id=60004588"):
        station.publish_station_features(replace(run, settings=Settings(station_id=7)))


def test_incremental_load_skips_processed_files(
    run, warehouse, landing_dir, stop_before
):
    run = replace(run, settings=Settings(new_files_only=True))
    write_landing_file(
        landing_dir,
        "market_orders/a/orders_1.json",
        make_order_book_json(make_order_record(1)),
    )
    write_landing_file(landing_dir, "market_orders/a/orders_2.json", "[")
    run_with_interruptions(loading.load_orders, run, stop_before, ["market_orders/"])
    write_landing_file(
        landing_dir,
        "market_orders/b/orders_1.json",
        make_order_book_json(make_order_record(2)),
        "20 08:00",
    )
    loading.load_orders(replace(run, run_id="second"))
    assert collect_sorted_values(warehouse.orders.read(), "order_id") == [1, 2]
    assert warehouse.quarantine("order_files").read().count() == 1


def test_fields_not_in_schema_are_stored_in_extra_fields(run, warehouse, landing_dir):
    record = make_order_record(
        1, href="/1", id_str="1", Tag='é"', gone=None, nested={"a": [1, True]}
    )
    order_book_json = make_order_book_json(record, make_order_record(2)).replace(
        '"Tag"', '"escrow": 2.50, "Tag"'
    )
    write_landing_file(landing_dir, "market_orders/p/orders_1.json", order_book_json)
    write_landing_file(
        landing_dir,
        "market_txns/a.xml",
        make_wallet_json({"Memo": ' a,"b"\n<\\ ', "blank": ""}),
    )
    loading.load_market_data(run)
    write_landing_file(
        landing_dir,
        "market_txns/b.xml",
        make_wallet_json({"transactionID": 2, "desk": 7}, 3),
    )
    loading.sync_ledger(run)

    def read_extra_fields(table, key_col):
        rows = collect_rows(table.read(), key_col, "extra_fields")
        return {
            record_id: fields_json and json.loads(fields_json)
            for record_id, fields_json in rows
        }

    nested_json = '{"a":[1,true]}'
    expected = {1: {"escrow": "2.50", "Tag": 'é"', "nested": nested_json}, 2: None}
    assert read_extra_fields(warehouse.orders, "order_id") == expected
    expected = {1: {"memo": ' a,"b"\n<\\ '}, 2: {"desk": "7"}, 3: None}
    assert read_extra_fields(warehouse.ledger, "transactionid") == expected
    extra_fields_df = QUERIES["load_extra_fields"](warehouse.spark, str(landing_dir))
    assert_same_rows(
        extra_fields_df.filter("table_name = 'orders'").select(
            "record_id", "field_name", "field_value"
        ),
        [
            (1, "escrow", "2.50"),
            (1, "Tag", 'é"'),
            (1, "nested", nested_json),
            (2, None, None),
        ],
    )


def test_supplied_lists_are_applied_to_watchlist(
    spark, run, warehouse, landing_dir, stop_before
):
    warehouse.watchlist.replace(
        create_watchlist_df(spark, turnover=[1, 1], active=[2, 3], mine=[9])
    )
    write_landing_file(
        landing_dir, "lists/turnover/a.csv", "type_id,volume_isk,typeName\ntbd,1,Coil\n"
    )
    write_landing_file(landing_dir, "lists/ids/a.csv", "3\n4\n4\n")
    write_landing_file(landing_dir, "market_history/10000030/4.json", "x" * 50_000)
    run_with_interruptions(
        watchlists.apply_watchlists, run, stop_before, ["watchlist/", "watchlists.done"]
    )
    assert sorted(
        collect_rows(warehouse.table(watchlists.LIST_REPLACEMENTS).read())
    ) == [
        ("active", 2, "dropped", 0),
        ("active", 3, "kept", 1),
        ("active", 4, "added", 2),
        ("mine", 9, "kept", 0),
        ("turnover", 1, "kept", 0),
    ]
    expected_df = create_watchlist_df(spark, turnover=[1], active=[3, 4], mine=[9])
    assert_same_rows(warehouse.watchlist.read(), expected_df)


def test_download_batch_supports_large_top_n(spark, landing_dir, as_if_large):
    create_watchlist_df(spark, active=range(3000)).write.parquet(
        str(landing_dir / "watchlist.parquet")
    )
    batch_df = QUERIES["history_download_batch"](
        spark, str(landing_dir), Settings(top_n=2823)
    )
    assert collect_sorted_values(batch_df, "list_position") == list(range(1, 2824))


def test_export_versions_are_published_complete_and_exactly_once(
    spark, run, warehouse, stop_before, monkeypatch
):
    export = publishing.get_published_exports(spark, f"{warehouse.root}/published")[
        "history"
    ]
    warehouse.history.replace(create_history_df(spark, [day(1, 5.0)]))
    run_with_interruptions(
        publishing.publish_exports, run, stop_before, ["orders/", "exports.done"]
    )
    warehouse.history.replace(create_history_df(spark, [day(1, 6.0)]))
    original_rename = filesystem.rename
    second_run = replace(run, run_id="second")

    def fail_before_final_rename(spark, path, new_path):
        if new_path == export.current_path:
            monkeypatch.setattr(filesystem, "rename", original_rename)
            raise Stopped
        original_rename(spark, path, new_path)

    monkeypatch.setattr(filesystem, "rename", fail_before_final_rename)
    with pytest.raises(Stopped):
        publishing.publish_exports(second_run)
    assert read_exported_records(export) == []
    publishing.publish_exports(second_run)
    assert [row["avg_price"] for row in read_exported_records(export)] == ["6.0"]
    assert list(export.superseded()) == [1] and collect_sorted_values(
        export.read(1), "avg_price"
    ) == [5]
