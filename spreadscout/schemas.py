"""Schemas of the five core tables. Timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a StructType of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per open order and capture. Rows with the same (type_id, recorded) form a snapshot.
ORDERS = struct(
    order_id=LONG,
    type_id=LONG,
    type_name=STRING,
    buy=BOOLEAN,
    price=DOUBLE,
    volume=LONG,
    volume_entered=LONG,
    min_volume=LONG,
    duration=INT,
    order_range=STRING,
    issued=TIMESTAMP,
    location_id=LONG,
    location_name=STRING,
    recorded=TIMESTAMP,
)

# One row per item, trading day and capture.
HISTORY = struct(
    type_id=LONG,
    trade_date=DATE,
    low_price=DOUBLE,
    high_price=DOUBLE,
    avg_price=DOUBLE,
    volume=LONG,
    order_count=LONG,
    recorded=TIMESTAMP,
)

# The account's own trades. Rows with the same transactionid are duplicates.
LEDGER = struct(
    transactionid=LONG,
    transactiondatetime=TIMESTAMP,
    typeid=LONG,
    quantity=LONG,
    price=DOUBLE,
    clientid=LONG,
    clienttypeid=LONG,
    stationid=LONG,
    journaltransactionid=LONG,
    transactiontype=STRING,
    clientname=STRING,
    transactionfor=STRING,
)

CATALOG = struct(type_id=LONG, type_name=STRING)

WATCHLIST = struct(type_id=LONG, list_name=STRING)

# One row per landed file: its path relative to the landing directory, capture time and contents.
FILES = struct(file_path=STRING, modified_at=TIMESTAMP, body=STRING)
