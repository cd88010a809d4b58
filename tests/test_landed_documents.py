"""Tests for landing documents generated from the sample data, verified with Python's JSON parser."""

import json

from spreadscout.queries import loads
from tests.support import collect_rows, run_sql

TURNOVER_WATCHLIST_SQL = (
    "SELECT DISTINCT type_id FROM watchlist WHERE list_name = 'turnover'"
)


def test_history_documents_match_stored_rows(spark, data_root):
    data_dir = data_root / "sf0.01"
    _, stored_rows = run_sql(
        "SELECT * EXCLUDE (recorded) FROM market_history", data_dir
    )
    landed_rows = collect_rows(loads.land_history_documents(spark, str(data_dir)))
    assert sorted(row[:1] for row in landed_rows) == sorted(
        run_sql(TURNOVER_WATCHLIST_SQL, data_dir)[1]
    )

    fields = ("date", "lowPrice", "highPrice", "avgPrice", "volume", "orderCount")
    for type_id, n_records, first_date, last_date, total_volume, body in landed_rows:
        item_rows = [row[1:] for row in stored_rows if row[0] == type_id]
        dates = [row[0] for row in item_rows]
        volumes = [row[4] for row in item_rows if row[4] is not None]
        records = json.loads(body)["items"]
        actual = [tuple(map(record.get, fields)) for record in records]
        expected = [(f"{row[0]}T00:00:00", *row[1:]) for row in item_rows]
        assert sorted(actual, key=repr) == sorted(expected, key=repr)
        assert actual == sorted(actual, key=lambda record: record[0])
        assert all(
            str(record.get("volume_str")) == str(record.get("volume"))
            for record in records
        )
        assert (n_records, total_volume) == (
            len(item_rows),
            sum(volumes) if volumes else None,
        )
        assert (first_date, last_date) == (
            min(dates, default=None),
            max(dates, default=None),
        )


def test_order_book_documents_concatenate_buys_then_sells(spark, data_root):
    data_dir = data_root / "sf0.01"
    bodies_by_path = dict(
        run_sql("SELECT file_path, body FROM side_files", data_dir)[1]
    )
    expected = {}
    for (type_id,) in run_sql(TURNOVER_WATCHLIST_SQL, data_dir)[1]:
        try:
            buys, sells = (
                json.loads(bodies_by_path[f"market_sides/{side}/{type_id}.json"])[
                    "items"
                ]
                for side in ("buy", "sell")
            )
        except (KeyError, TypeError, ValueError):
            continue
        order_ids = [record.get("id") for record in buys + sells]
        expected[type_id] = (len(buys), len(sells), order_ids, buys + sells)
    landed_rows = collect_rows(loads.land_order_books(spark, str(data_dir)))
    assert {
        type_id: (*summary, json.loads(body)) for type_id, *summary, body in landed_rows
    } == expected
