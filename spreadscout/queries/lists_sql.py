"""Reference SQL for the watchlist queries."""

from spreadscout.queries.common_sql import last_days_predicate
from spreadscout.queries.files_sql import (
    IS_FLAT_LAYOUT,
    IS_HOME_REGION,
    IS_ORDER_FILE,
    LIST_RECORDS,
    PATH_ITEM_ID,
)

_WEEKLY_TURNOVER = f"""(
    SELECT type_id, sum(avg_price * volume) AS volume_isk
    FROM market_history WHERE {last_days_predicate(7)} GROUP BY type_id)"""

TURNOVER_WATCHLIST = f"""
SELECT type_id, volume_isk, type_name
FROM {_WEEKLY_TURNOVER} LEFT JOIN item_types USING (type_id) WHERE volume_isk >= 1e9
"""

ACTIVE_ITEMS = f"""
SELECT {PATH_ITEM_ID} AS type_id, strlen(body) AS file_size
FROM history_files WHERE {IS_HOME_REGION} AND file_size > 40960
"""

READ_WATCHLISTS = f"""
SELECT file_path, kind, type_id,
    if(kind = 'turnover', TRY_CAST(fields[2] AS DOUBLE), NULL) AS volume_isk,
    if(kind = 'turnover', fields[3], NULL) AS type_name,
    if(kind = 'active', TRY_CAST(fields[2] AS BIGINT), NULL) AS file_size
FROM {LIST_RECORDS} WHERE kind IN ('turnover', 'active', 'ids')
"""

WATCHLIST_CHANGES = f"""
SELECT type_id, volume_isk,
    CASE WHEN listed.type_id IS NULL THEN 'added' WHEN volume_isk >= 1e9 THEN 'kept'
        ELSE 'dropped' END AS outcome
FROM {_WEEKLY_TURNOVER}
FULL JOIN (SELECT DISTINCT type_id FROM watchlist WHERE list_name = 'turnover') listed
    USING (type_id)
WHERE volume_isk >= 1e9 OR listed.type_id IS NOT NULL
"""

ITEMS_NOT_LANDED = f"""
SELECT type_id, 'history' AS feed FROM watchlist WHERE list_name = 'turnover'
UNION SELECT type_id, 'orders' FROM watchlist WHERE list_name = 'turnover'
UNION SELECT type_id, 'region_history' FROM watchlist WHERE list_name = 'active'
EXCEPT SELECT {PATH_ITEM_ID}, 'history' FROM history_files WHERE {IS_FLAT_LAYOUT}
EXCEPT SELECT {PATH_ITEM_ID}, 'orders' FROM order_files WHERE {IS_ORDER_FILE}
EXCEPT SELECT {PATH_ITEM_ID}, 'region_history' FROM history_files WHERE {IS_HOME_REGION}
"""

HISTORY_DOWNLOAD_BATCH = """
SELECT *, file_path IN (SELECT file_path FROM history_files) AS landed
FROM (
    SELECT type_id, (row_number() OVER (ORDER BY type_id))::INTEGER AS list_position,
        'market_history/history_' || type_id || '.json' AS file_path
    FROM watchlist WHERE list_name = 'active' GROUP BY type_id)
WHERE list_position <= 100
"""

APPLY_WATCHLISTS = f"""
WITH new AS (
    SELECT list_name, type_id, count(DISTINCT file_path) AS n_files
    FROM (
        SELECT if(kind = 'turnover', kind, 'active') AS list_name, type_id, file_path
        FROM ({READ_WATCHLISTS})
        UNION ALL SELECT 'active', type_id, 'history' FROM ({ACTIVE_ITEMS}))
    GROUP BY ALL),
old AS (SELECT DISTINCT list_name, type_id, true AS was_listed FROM watchlist)
SELECT list_name, type_id,
    CASE WHEN was_listed IS NULL THEN 'added'
        WHEN new.n_files IS NULL AND old.list_name IN (SELECT list_name FROM new) THEN 'dropped'
        ELSE 'kept' END AS outcome,
    coalesce(new.n_files, 0) AS n_files
FROM new FULL JOIN old USING (list_name, type_id)
"""
