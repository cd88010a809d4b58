"""Factories for small test inputs. All names, IDs and documents are synthetic."""

import json
import os
from datetime import UTC, date, datetime, timedelta
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spreadscout import Settings, schemas

NOW = Settings().now
TODAY = Settings().today
HOME_STATION_ID = Settings().station_id


def at(day_and_time):
    """Parse a day and time such as "31 11:59" or "31 11:58:30" into a January 2024 datetime."""
    return datetime.fromisoformat(f"2024-01-{day_and_time}")


def date_days_ago(days):
    return TODAY - timedelta(days=days)


def order(order_id, buy, price, **others):
    defaults = {
        "type_id": 1,
        "volume": 10,
        "volume_entered": 10,
        "order_range": "station",
        "issued": at("31 10:00"),
        "location_id": HOME_STATION_ID,
        "recorded": at("31 11:00"),
    }
    return {"order_id": order_id, "buy": buy, "price": price, **defaults, **others}


def ask(order_id, price, **others):
    return order(order_id, False, price, **others)


def bid(order_id, price, **others):
    return order(order_id, True, price, **others)


def day(trade_date, avg_price, volume=100, **others):
    defaults = {
        "type_id": 1,
        "low_price": 10.0,
        "high_price": 20.0,
        "recorded": at("31 07:00"),
    }
    resolved_date = (
        trade_date if isinstance(trade_date, date) else date_days_ago(trade_date)
    )
    return {
        "trade_date": resolved_date,
        "avg_price": avg_price,
        "volume": volume,
        **defaults,
        **others,
    }


def trade(transaction_id, side, quantity, price, **others):
    return {
        "transactionid": transaction_id,
        "transactiontype": side,
        "quantity": quantity,
        "price": price,
        "typeid": 1,
        "stationid": HOME_STATION_ID,
        "transactiondatetime": at("20 00:00") + timedelta(minutes=transaction_id),
        **others,
    }


def create_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_orders_df(spark, rows):
    return spark.createDataFrame(
        create_arrow_table(schemas.ORDERS, rows), schemas.ORDERS
    )


def create_history_df(spark, rows):
    return spark.createDataFrame(
        create_arrow_table(schemas.HISTORY, rows), schemas.HISTORY
    )


def create_ledger_df(spark, rows):
    return spark.createDataFrame(
        create_arrow_table(schemas.LEDGER, rows), schemas.LEDGER
    )


def create_catalog_df(spark, names_by_type_id):
    rows = [
        {"type_id": type_id, "type_name": name}
        for type_id, name in names_by_type_id.items()
    ]
    return spark.createDataFrame(create_arrow_table(schemas.CATALOG, rows))


def create_watchlist_df(spark, **watchlists):
    rows = [
        {"type_id": type_id, "list_name": name}
        for name in watchlists
        for type_id in watchlists[name]
    ]
    return spark.createDataFrame(create_arrow_table(schemas.WATCHLIST, rows))


def make_history_record(trade_date="2024-01-30", **others):
    defaults = {
        "lowPrice": 10.0,
        "highPrice": 20.0,
        "avgPrice": 12.5,
        "volume": 100,
        "orderCount": 5,
    }
    return {"date": f"{trade_date}T00:00:00", **defaults, "volume_str": "100", **others}


def make_order_record(order_id, type_id=1, **others):
    return {
        "id": order_id,
        "buy": False,
        "price": 12.0,
        "volume": 40,
        "range": "region",
        "issued": "2024-01-31T09:58:30",
        "type": {"id": type_id, "name": "Copper Coil"},
        "location": {"id": HOME_STATION_ID, "name": "North Dock"},
        **others,
    }


def make_items_json(*records):
    return json.dumps({"items": records, "totalCount": len(records)})


def make_order_book_json(*records):
    return json.dumps(records)


def make_wallet_json(*rows):
    """Build a wallet XML response. Each row is a transaction ID or a dict of attribute overrides."""
    defaults = {
        "transactionID": 1,
        "transactionDateTime": "2024-01-30 09:15:00",
        "typeID": 1,
        "transactionType": "buy",
        "quantity": 3,
        "price": 12.5,
    }
    elements = ""
    for row in rows:
        attributes = {
            **defaults,
            **(row if isinstance(row, dict) else {"transactionID": row}),
        }
        pairs = (
            f"{key}={quoteattr(str(value))}"
            for key, value in attributes.items()
            if value is not None
        )
        elements += f"<row {' '.join(pairs)}/>"
    return f'<?xml version="1.0"?>\n<reply><result><rowset>{elements}</rowset></result></reply>\n'


def write_landing_file(landing_dir, path, body, modified="31 11:30:45"):
    """Write a file to the landing directory and set its modification time."""
    file = landing_dir / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(body.encode())
    os.utime(file, (0, at(modified).replace(tzinfo=UTC).timestamp()))


def append_landing_parquet(landing_dir, table_name, schema, rows):
    """Append a Parquet file to a landing table, with a later mtime than its existing files."""
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(schema, rows), table_dir / f"{part_index}.parquet"
    )
    os.utime(table_dir / f"{part_index}.parquet", (0, NOW.timestamp() + part_index))
