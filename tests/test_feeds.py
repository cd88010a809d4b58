"""Tests for reading landing files, using synthetic documents, many deliberately malformed."""

import json
from datetime import date

import pytest

from spreadscout import schemas
from spreadscout.sources import feeds, layouts, lists
from tests.samples import (
    at,
    make_order_book_json,
    make_history_record,
    make_items_json,
    write_landing_file,
    append_landing_parquet,
    make_order_record,
    make_wallet_json,
)
from tests.support import assert_same_rows, collect_rows, session_conf


def land_and_validate_files(run, landing_dir, feed, bodies_by_path):
    for path, body in bodies_by_path.items():
        write_landing_file(landing_dir, path, body)
    return feeds.check_files(run.landing.files(feed.layout), feed)


def assert_validation_reasons(run, landing_dir, feed, path_template, cases):
    """Write each (expected reason, body) case to a numbered file and check its rejection reason."""
    paths = [path_template.format(index) for index in range(1, len(cases) + 1)]
    reasons, bodies = zip(*cases, strict=True)
    files_df = land_and_validate_files(
        run, landing_dir, feed, dict(zip(paths, bodies, strict=True))
    )
    assert dict(collect_rows(files_df, "file_path", "reason")) == dict(
        zip(paths, reasons, strict=True)
    )


def test_history_validation_accepts_or_rejects_entire_file(run, landing_dir):
    valid_body = make_items_json(make_history_record())

    def make_body_with(**overrides):
        return make_items_json(make_history_record(), make_history_record(**overrides))

    cases = [
        (None, valid_body),
        (None, json.dumps(json.loads(valid_body), indent=2) + "\r\n"),
        (None, make_items_json()),
        (
            None,
            make_body_with(
                volume="7", avgPrice="1e3", lowPrice=None, unlisted={"a": [1]}
            ),
        ),
        ("document", ""),
        ("document", "null"),
        ("document", valid_body[:-1]),
        ("document", valid_body + " trailing"),
        ("document", valid_body + valid_body),
        ("document", f"{valid_body},{valid_body}"),
        ("document", f"[{valid_body}]"),
        ("document", valid_body + '], "x": [1'),
        ("document", valid_body + '], "closed": true} trailing'),
        ("document", valid_body.replace('"', "'")),
        ("document", '{"message": "busy"}'),
        ("document", '{"items": {}}'),
        ("document", "<html>closed</html>"),
        ("record", make_body_with(avgPrice="n/a")),
        ("record", make_body_with(avgPrice="NaN")),
        ("record", make_body_with(avgPrice="5f")),
        ("record", make_body_with(avgPrice="0x1p3")),
        ("record", make_body_with(avgPrice=True)),
        ("record", valid_body.replace("12.5", "1e999")),
        ("record", make_body_with(volume=1.5)),
        ("record", make_body_with(volume=2**63)),
        ("record", make_body_with(volume="")),
        ("record", make_body_with(date=None)),
        ("record", make_body_with(date="2024")),
        ("record", make_body_with(date="2024-02-30T00:00:00")),
        ("record", make_body_with(date="2024-01-30T25:00:00")),
        ("record", make_items_json(make_history_record(), None)),
        ("record", make_items_json(make_history_record(), 5)),
    ]
    assert_validation_reasons(
        run, landing_dir, feeds.HISTORY, "market_history/history_{}.json", cases
    )


def test_order_validation_accepts_or_rejects_entire_file(run, landing_dir):
    def make_body_with(**overrides):
        return make_order_book_json(
            make_order_record(1), make_order_record(2, **overrides)
        )

    cases = [
        (None, "[]"),
        (None, make_body_with(id=None, issued=None, range=5, type={"id": "1"})),
        ("document", json.dumps(make_order_record(1))),
        ("document", "["),
        ("record", make_body_with(type=None)),
        ("record", make_body_with(type=7)),
        ("record", make_body_with(location={"name": "North Dock"})),
        ("record", make_body_with(issued="unknown")),
        ("record", make_body_with(buy="y")),
        ("record", make_body_with(duration=2**31)),
    ]
    assert_validation_reasons(
        run, landing_dir, feeds.ORDERS, "market_orders/a b/orders_{}.json", cases
    )


@pytest.fixture(params=["false", "true"])
def either_case_rule(spark, request):
    with session_conf(spark, {"spark.sql.caseSensitive": request.param}):
        yield


@pytest.mark.usefixtures("either_case_rule")
def test_wallet_validation_accepts_or_rejects_entire_file(run, landing_dir):
    valid_body = make_wallet_json(1, 2)
    cases = [
        (None, valid_body),
        (None, valid_body + "<!-- cached -->\n"),
        (None, "\ufeff" + valid_body),
        (None, make_wallet_json()),
        (None, make_wallet_json({"quantity": "", "price": None})),
        (None, '<reply><error code="17">Wallet is busy</error></reply>'),
        ("document", ""),
        ("document", " \n"),
        ("document", valid_body[:-3]),
        ("document", valid_body + "trailing"),
        ("document", valid_body + "<reply/>"),
        ("document", valid_body.replace("12.5", "1 & 2")),
        ("document", "<html><body>closed<hr></body></html>"),
        ("record", make_wallet_json(1, {"price": "n/a"})),
        ("record", make_wallet_json(1, {"price": "12d"})),
        ("record", make_wallet_json(1, {"transactionID": ""})),
        ("record", make_wallet_json(1, {"typeID": None})),
        ("record", make_wallet_json(1, {"transactionDateTime": "2024-01-32 25:00:00"})),
    ]
    assert_validation_reasons(
        run, landing_dir, feeds.WALLET, "market_txns/{}.xml", cases
    )


def test_load_quarantines_invalid_paths_and_skips_other_layouts(run, landing_dir):
    invalid_names = [
        "history_07.json",
        "history_x.json",
        "history_7.json.tmp",
        f"history_{10**18}.json",
    ]
    names = [*invalid_names, "history_7.json", "5/7.json"]
    bodies_by_path = {f"market_history/{name}": make_items_json() for name in names}
    files_df = land_and_validate_files(
        run, landing_dir, feeds.HISTORY.only(layouts.FLAT_HISTORY), bodies_by_path
    )
    assert dict(collect_rows(files_df, "file_path", "reason")) == {
        "market_history/history_7.json": None,
        **{f"market_history/{name}": "path" for name in invalid_names},
    }


def test_parquet_packed_and_raw_files_parse_identically(run, landing_dir):
    body = make_items_json(make_history_record(volume=str(2**40), lowPrice=None))
    modified_at = at("31 11:30:45")
    packed_row = {
        "file_path": "market_history/5/8.json",
        "modified_at": modified_at,
        "body": body,
    }
    append_landing_parquet(landing_dir, "history_files", schemas.FILES, [packed_row])
    files_df = land_and_validate_files(
        run, landing_dir, feeds.HISTORY, {"market_history/history_7.json": body}
    )
    values = (date(2024, 1, 30), None, 20, 12.5, 2**40, 5, at("31 11:30"))
    assert_same_rows(
        feeds.to_history_rows(feeds.sound_files(files_df)), [(7, *values), (8, *values)]
    )
    assert (
        collect_rows(files_df, "modified_at", "n_bytes")
        == [(modified_at, len(body))] * 2
    )


def test_extra_order_fields_never_reject_a_file(run, landing_dir):
    body = make_order_book_json(
        make_order_record(1, escrow=2.5),
        make_order_record(2, escrow="n/a"),
        make_order_record(3),
    )
    feed = feeds.ORDERS.with_fields({"escrow": schemas.DOUBLE})
    files_df = land_and_validate_files(
        run, landing_dir, feed, {"market_orders/pull/orders_1.json": body}
    )
    orders_df = feeds.to_order_rows(feeds.sound_files(files_df), "escrow")
    assert collect_rows(orders_df, "order_id", "escrow") == [
        (1, 2.5),
        (2, None),
        (3, None),
    ]


def test_timezone_aware_timestamps_are_converted_to_utc(run, landing_dir):
    timestamps = [
        "2024-01-31T11:00:00+02:00",
        "2024-01-31T09:00:00Z",
        "2024-01-31T09:00:00",
    ]
    body = make_order_book_json(
        *(make_order_record(1, issued=timestamp) for timestamp in timestamps)
    )
    files_df = land_and_validate_files(
        run, landing_dir, feeds.ORDERS, {"market_orders/pull/orders_1.json": body}
    )
    assert (
        collect_rows(feeds.to_order_rows(feeds.sound_files(files_df)), "issued")
        == [(at("31 09:00"),)] * 3
    )


def test_each_raw_file_is_listed_once_with_its_modification_time(run, landing_dir):
    packed_files = [
        ("both.xml", "31 11:30:45"),
        ("older.xml", "30 08:00"),
        ("newer.xml", "31 11:59"),
    ]
    rows = [
        {
            "file_path": f"market_txns/{name}",
            "modified_at": at(modified_at),
            "body": "packed",
        }
        for name, modified_at in packed_files
    ]
    append_landing_parquet(landing_dir, "wallet_files", schemas.FILES, rows)
    for name in [
        "both.xml",
        "older.xml",
        "newer.xml",
        "_pull.xml",
        "_a=b.xml",
        ".draft",
    ]:
        write_landing_file(landing_dir, f"market_txns/{name}", "loose")
    write_landing_file(landing_dir, "market_txns/empty.xml", "")
    assert sorted(
        collect_rows(run.landing.files(layouts.WALLET), *schemas.FILES.names)
    ) == [
        ("market_txns/_a=b.xml", at("31 11:30:45"), "loose"),
        ("market_txns/_pull.xml", at("31 11:30:45"), "loose"),
        ("market_txns/both.xml", at("31 11:30:45"), "packed"),
        ("market_txns/empty.xml", at("31 11:30:45"), ""),
        ("market_txns/newer.xml", at("31 11:59"), "packed"),
        ("market_txns/older.xml", at("31 11:30:45"), "loose"),
    ]


@pytest.mark.usefixtures("either_case_rule")
def test_xml_attributes_match_case_insensitively_and_preserve_values(run, landing_dir):
    client_name = ' d\'Ürn & "Kin" <3> '
    body = make_wallet_json(
        {"transactionID": None, "TRANSACTIONID": 2**62 + 1, "ClientName": client_name}
    )
    files_df = land_and_validate_files(
        run, landing_dir, feeds.WALLET, {"market_txns/a.xml": body}
    )
    trades_df = feeds.to_trade_rows(feeds.sound_files(files_df))
    assert collect_rows(trades_df, "transactionid", "clientname", "clientid") == [
        (2**62 + 1, client_name, None)
    ]


def test_parses_all_three_item_list_formats(run, landing_dir):
    turnover_csv = '1,2.5,"a, ""b""\r\nc"\r\n\r\n2,x, 5" \\ d \r\ntbd,1,e'
    write_landing_file(
        landing_dir,
        "lists/turnover/a.csv",
        f"type_id,volume_isk,typeName\r\n{turnover_csv}",
    )
    write_landing_file(
        landing_dir, "lists/active/a.csv", "type_id, file_size\n3,41000\n3,\n4\n"
    )
    write_landing_file(landing_dir, "lists/ids/a.csv", "\ufeff5\n 006 \n  \n-7\n")
    write_landing_file(
        landing_dir,
        "lists/catalog/a.csv",
        "typeID,groupID,typeName,description\n9,1,Coil,\n",
    )
    records_df = lists.parse_csv_records(
        run.landing.files(layouts.ITEM_LISTS), layouts.ITEM_LISTS
    )
    assert_same_rows(
        lists.to_list_entries(records_df).drop("file_path"),
        [
            ("turnover", 1, 2.5, 'a, "b"\r\nc', None),
            ("turnover", 2, None, ' 5" \\ d ', None),
            ("active", 3, None, None, 41000),
            ("active", 3, None, None, None),
            ("active", 4, None, None, None),
            ("ids", 5, None, None, None),
            ("ids", 6, None, None, None),
        ],
    )
    assert_same_rows(
        lists.get_invalid_records(records_df).select("text"), [("tbd,1,e",), ("-7",)]
    )
