"""Reference SQL for the load queries."""

from spreadscout.queries.common_sql import (
    CURRENT_BOOKS,
    DAILY_VALUE_COLUMNS,
    ORDER_COLUMNS,
    enriched_history_sql,
)
from spreadscout.queries.files_sql import (
    HISTORY_FILES,
    HISTORY_RECORDS,
    IS_FLAT_LAYOUT,
    IS_HOME_REGION,
    LIST_RECORDS,
    ORDER_FILES,
    ORDER_RECORDS,
    SIDE_FILES,
    SIDE_RECORDS,
    WALLET_FILES,
)
from spreadscout.queries.wallet_sql import LEDGER_HIGH_WATER_APPEND

LOADED_ORDERS = f"""(
    SELECT {ORDER_COLUMNS} FROM market_orders
    UNION ALL SELECT {ORDER_COLUMNS} FROM {ORDER_RECORDS})"""

LOAD_HISTORY_FILES = f"""
SELECT type_id, trade_date, {DAILY_VALUE_COLUMNS}, recorded, avg_price * volume AS volume_isk
FROM {HISTORY_RECORDS} WHERE {IS_FLAT_LAYOUT}
"""

LOAD_ORDER_FILES = f"""
SELECT {ORDER_COLUMNS},
    TRY_CAST(json_extract_string(files.records[place], '$.escrow') AS DOUBLE) AS escrow
FROM {ORDER_RECORDS} JOIN (SELECT file_path, records FROM {ORDER_FILES}) files USING (file_path)
"""

LOAD_SIDE_FILES = f"""
SELECT order_id, type_id, item_types.type_name, buy, price, volume, volume_entered, min_volume,
    duration, order_range, issued, location_id
FROM {SIDE_RECORDS} LEFT JOIN item_types USING (type_id)
WHERE path_item IN (
    SELECT path_item FROM {SIDE_FILES} WHERE reason IS NULL GROUP BY ALL HAVING count(*) = 2)
"""

LOAD_MARKET_DATA = f"""
WITH loaded(table_name, type_id, n, price, moment) AS (
    SELECT 'history', type_id, volume, avg_price, recorded FROM ({LOAD_HISTORY_FILES})
    UNION ALL SELECT 'orders', type_id, volume, price, recorded FROM {LOADED_ORDERS}
    UNION ALL SELECT 'transactions', typeid, quantity, price, transactiondatetime FROM wallet_ledger
    UNION ALL SELECT 'transactions', typeid, quantity, price, transactiondatetime
    FROM ({LEDGER_HIGH_WATER_APPEND}))
SELECT table_name, type_id, count(*) AS n_rows, sum(n)::BIGINT AS units,
    sum(price * n) AS value_isk, max(moment) AS newest
FROM loaded GROUP BY ALL
"""

ENRICHED_HISTORY = f"""
SELECT type_id, trade_date, {DAILY_VALUE_COLUMNS}, volume_isk, high_vol, low_vol
FROM {enriched_history_sql(HISTORY_RECORDS)} WHERE {IS_HOME_REGION}
"""

UNION_HISTORY_LAYOUTS = f"""
WITH records AS {enriched_history_sql(HISTORY_RECORDS)}
SELECT 'flat' AS layout, 10000030::BIGINT AS region_id, type_id, trade_date, {DAILY_VALUE_COLUMNS},
    volume_isk, recorded
FROM records WHERE {IS_FLAT_LAYOUT}
UNION ALL BY NAME
SELECT 'region' AS layout, split_part(file_path, '/', 2)::BIGINT AS region_id, type_id, trade_date,
    {DAILY_VALUE_COLUMNS}, volume_isk, high_vol, low_vol
FROM records WHERE NOT {IS_FLAT_LAYOUT}
"""

# Rejected files, excluding the free-text `detail` column.
REJECTION_REASONS = f"""
SELECT source_table, file_path, modified_at, coalesce(strlen(body), 0) AS n_bytes, reason
FROM (
    SELECT 'history_files' AS source_table, * EXCLUDE (records) FROM {HISTORY_FILES}
    UNION ALL SELECT 'order_files', * EXCLUDE (records) FROM {ORDER_FILES}
    UNION ALL SELECT 'side_files', * EXCLUDE (records) FROM {SIDE_FILES}
    UNION ALL SELECT 'wallet_files', * EXCLUDE (records) FROM {WALLET_FILES})
WHERE reason IS NOT NULL
"""

UPSERT_HISTORY = f"""
WITH candidates AS (
    SELECT *, true AS is_stored FROM market_history
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM {HISTORY_RECORDS} WHERE {IS_FLAT_LAYOUT} OR {IS_HOME_REGION})
SELECT type_id, trade_date, {DAILY_VALUE_COLUMNS}, recorded,
    CASE WHEN NOT first(is_stored) OVER stored_first THEN 'inserted'
        WHEN is_stored THEN 'kept'
        WHEN ({DAILY_VALUE_COLUMNS}) IS DISTINCT FROM first(({DAILY_VALUE_COLUMNS})) OVER stored_first THEN 'revised'
        ELSE 'confirmed' END AS outcome
FROM candidates
WINDOW stored_first AS (PARTITION BY type_id, trade_date ORDER BY is_stored DESC, recorded DESC)
QUALIFY row_number() OVER (
    PARTITION BY type_id, trade_date
    ORDER BY recorded DESC, is_stored DESC, file_path DESC, place DESC) = 1
"""

UPSERT_ITEM_CATALOG = f"""
WITH updates AS (
    SELECT type_id, fields[3] AS new_name FROM {LIST_RECORDS}
    WHERE kind = 'catalog' AND new_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY type_id ORDER BY modified_at DESC, file_path DESC, place DESC) = 1)
SELECT type_id, coalesce(new_name, item_types.type_name) AS type_name,
    CASE WHEN item_types.type_id IS NULL THEN 'inserted'
        WHEN new_name IS NULL OR new_name = item_types.type_name THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM item_types FULL JOIN updates USING (type_id)
"""

REFRESH_CURRENT_BOOKS = f"""
WITH newest AS (
    SELECT file_path, path_item, recorded FROM {ORDER_FILES} WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY path_item ORDER BY modified_at DESC, file_path DESC) = 1),
replacing AS (
    SELECT * FROM newest
    WHERE NOT EXISTS (
        SELECT 1 FROM market_orders log
        WHERE type_id = path_item AND log.recorded >= newest.recorded))
SELECT {ORDER_COLUMNS} FROM {CURRENT_BOOKS} WHERE type_id NOT IN (SELECT path_item FROM replacing)
UNION ALL
SELECT {ORDER_COLUMNS} FROM {ORDER_RECORDS} WHERE file_path IN (SELECT file_path FROM replacing)
"""

COMPACT_ORDER_LOG = f"""
SELECT type_id, recorded::DATE AS capture_date, sum(copies)::BIGINT AS rows_in,
    count(*) AS rows_kept, count(DISTINCT recorded) AS n_snapshots,
    coalesce(sum(volume), 0)::BIGINT AS units_kept
FROM (SELECT *, count(*) AS copies FROM {LOADED_ORDERS} GROUP BY ALL)
GROUP BY ALL
"""

REGIONAL_PRICE_GAPS = f"""
WITH latest AS (
    SELECT *, if({IS_FLAT_LAYOUT}, 10000030, TRY_CAST(split_part(file_path, '/', 2) AS BIGINT)) AS region
    FROM {HISTORY_RECORDS} WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
    QUALIFY row_number() OVER (
        PARTITION BY region, type_id, trade_date
        ORDER BY modified_at DESC, file_path DESC, place DESC) = 1),
days AS (SELECT * FROM latest WHERE avg_price > 0 AND volume > 0)
SELECT type_id, a.region AS from_region, b.region AS to_region, count(*) AS n_days,
    sum(a.avg_price * a.volume) / sum(a.volume) AS from_price,
    sum(b.avg_price * b.volume) / sum(b.volume) AS to_price,
    to_price * 0.962 - from_price * 1.026 AS unit_profit,
    unit_profit / (from_price * 1.026) AS net_return,
    avg(least(a.volume, b.volume)) AS daily_units, unit_profit * daily_units AS profit_isk
FROM days a JOIN days b USING (type_id, trade_date) WHERE a.region <> b.region
GROUP BY type_id, a.region, b.region
"""

PUBLISH_EXPORTS = """
WITH editions(edition, cutoff) AS (VALUES (1, TIMESTAMP '2024-01-28'), (2, NULL)),
exported AS (
    SELECT 'history' AS export_name, edition, type_id, volume AS n, avg_price AS price, '' AS name
    FROM market_history, editions WHERE cutoff IS NULL OR recorded < cutoff
    UNION ALL SELECT 'transactions', edition, typeid, quantity, price, clientname
    FROM wallet_ledger, editions WHERE cutoff IS NULL OR transactiondatetime < cutoff
    UNION ALL (
        SELECT 'orders', edition, type_id, volume, price, type_name
        FROM market_orders, editions WHERE cutoff IS NULL OR recorded < cutoff
        QUALIFY recorded = max(recorded) OVER (PARTITION BY edition, type_id)))
SELECT export_name, edition, type_id, edition = 2 AS is_current, count(*) AS n_rows,
    coalesce(sum(n), 0)::BIGINT AS units, coalesce(sum(price * n), 0) AS value_isk,
    coalesce(sum(strlen(name)), 0)::BIGINT AS name_bytes
FROM exported GROUP BY export_name, edition, type_id
"""
