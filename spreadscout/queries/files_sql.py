"""Subqueries that parse and validate the landed files.

`*_FILES` has one row per file with its validation failure `reason`, or null if the file is valid.
`*_RECORDS` has one row per record in the valid files.
"""

ID_PATTERN = "[1-9][0-9]{0,17}"
PATH_ITEM_ID = r"TRY_CAST(regexp_extract(file_path, '([0-9]+)\.json$', 1) AS BIGINT)"
IS_FLAT_LAYOUT = (
    rf"regexp_full_match(file_path, 'market_history/history_{ID_PATTERN}\.json')"
)
IS_HOME_REGION = (
    rf"regexp_full_match(file_path, 'market_history/10000030/{ID_PATTERN}\.json')"
)
IS_ORDER_FILE = (
    rf"regexp_full_match(file_path, 'market_orders/[^/]+/orders_{ID_PATTERN}\.json')"
)

# Map each column to its source field and SQL type. A "!" marks a required field.
_HISTORY_FIELDS = {
    "trade_date": "date TIMESTAMP !",
    "low_price": "lowPrice DOUBLE",
    "high_price": "highPrice DOUBLE",
    "avg_price": "avgPrice DOUBLE",
    "volume": "volume BIGINT",
    "order_count": "orderCount BIGINT",
}
_ORDER_FIELDS = {
    "order_id": "id BIGINT",
    "type_id": "type.id BIGINT !",
    "type_name": "type.name VARCHAR",
    "buy": "buy BOOLEAN",
    "price": "price DOUBLE",
    "volume": "volume BIGINT",
    "volume_entered": "volumeEntered BIGINT",
    "min_volume": "minVolume BIGINT",
    "duration": "duration INTEGER",
    "order_range": "range VARCHAR",
    "issued": "issued TIMESTAMP",
    "location_id": "location.id BIGINT !",
    "location_name": "location.name VARCHAR",
}
_TRADE_FIELDS = {
    "transactionid": "transactionid BIGINT !",
    "transactiondatetime": "transactiondatetime TIMESTAMP !",
    "typeid": "typeid BIGINT !",
    "quantity": "quantity BIGINT",
    "price": "price DOUBLE",
    "clientid": "clientid BIGINT",
    "clienttypeid": "clienttypeid BIGINT",
    "stationid": "stationid BIGINT",
    "journaltransactionid": "journaltransactionid BIGINT",
    "transactiontype": "transactiontype VARCHAR",
    "clientname": "clientname VARCHAR",
    "transactionfor": "transactionfor VARCHAR",
    "note": "note VARCHAR",
}

_XML_ESCAPES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#x27;": "''", "&amp;": "&"}
# DuckDB has no XML parser, so a response is treated as well-formed unless it is truncated.
_XML_ROWS = r"""CASE WHEN regexp_matches(body, '</reply>\s*$')
    THEN regexp_extract_all(body, '<row\s[^>]*>') END"""


def json_array_sql(path: str) -> str:
    """Build an expression for the elements of the JSON array at `path` in `body`, or null."""
    return f"""CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body, '{path}') = 'ARRAY' THEN json_extract(body, '{path}[*]') END
    END"""


def _json_value_sql(source: str) -> str:
    return f"json_extract_string(record, '$.{source}')"


def _xml_value_sql(source: str) -> str:
    expr = rf"""nullif(regexp_extract(record, '(?i)\s{source}="([^"]*)"', 1), '')"""
    for entity, character in _XML_ESCAPES.items():
        expr = f"replace({expr}, '{entity}', '{character}')"
    return expr


def _build_feed_sql(
    table: str, path_predicate: str, records_expr: str, fields: dict[str, str]
) -> tuple[str, str]:
    extract_value = _xml_value_sql if records_expr == _XML_ROWS else _json_value_sql
    columns, error_conditions = [], []
    for column, field_spec in fields.items():
        source, sql_type, *required = field_spec.split()
        cast_expr = f"TRY_CAST({extract_value(source)} AS {sql_type})"
        columns.append(f"{cast_expr} AS {column}")
        expects_value = "true" if required else f"{extract_value(source)} IS NOT NULL"
        error_conditions.append(f"({expects_value} AND {cast_expr} IS NULL)")
    files_sql = f"""(
    SELECT *, date_trunc('minute', modified_at) AS recorded, {PATH_ITEM_ID} AS path_item,
        CASE WHEN NOT {path_predicate} THEN 'path'
            WHEN records IS NULL THEN 'document'
            WHEN len([1 FOR record IN records IF {" OR ".join(error_conditions)}]) > 0 THEN 'record'
        END AS reason
    FROM (SELECT *, {records_expr} AS records FROM {table}))"""
    records_sql = f"""(
    SELECT file_path, modified_at, recorded, path_item, place, {", ".join(columns)}
    FROM (
        SELECT * EXCLUDE (body, records),
            unnest(records) AS record, generate_subscripts(records, 1) AS place
        FROM {files_sql} WHERE reason IS NULL))"""
    return files_sql, records_sql


HISTORY_FILES, _HISTORY_ROWS = _build_feed_sql(
    "history_files",
    rf"regexp_full_match(file_path, 'market_history/(history_|{ID_PATTERN}/){ID_PATTERN}\.json')",
    json_array_sql("$.items"),
    _HISTORY_FIELDS,
)
HISTORY_RECORDS = f"""(
    SELECT * REPLACE (trade_date::DATE AS trade_date), path_item AS type_id FROM {_HISTORY_ROWS})"""

ORDER_FILES, ORDER_RECORDS = _build_feed_sql(
    "order_files", IS_ORDER_FILE, json_array_sql("$"), _ORDER_FIELDS
)

SIDE_FILES, SIDE_RECORDS = _build_feed_sql(
    "side_files",
    rf"regexp_full_match(file_path, 'market_sides/(buy|sell)/{ID_PATTERN}\.json')",
    json_array_sql("$.items"),
    _ORDER_FIELDS,
)

WALLET_FILES, WALLET_RECORDS = _build_feed_sql(
    "wallet_files",
    r"regexp_full_match(file_path, 'market_txns/[^/]+\.xml')",
    _XML_ROWS,
    _TRADE_FIELDS,
)

# One row per CSV record that has a valid ID, with its unquoted `fields`.
LIST_RECORDS = r"""(
    SELECT *, trim(fields[1])::BIGINT AS type_id
    FROM (
        SELECT file_path, modified_at, place, split_part(file_path, '/', 2) AS kind,
            [nullif(CASE WHEN field LIKE '"%'
                THEN replace(field[2:-2], '""', '"') ELSE field END, '')
                FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
        FROM (
            SELECT file_path, modified_at,
                unnest(lines) AS line, generate_subscripts(lines, 1) AS place
            FROM (
                SELECT *, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM list_files
                WHERE regexp_full_match(file_path, 'lists/[^/]+/[^/]+\.csv'))))
    WHERE regexp_full_match(trim(fields[1]), '[0-9]{1,18}'))"""
