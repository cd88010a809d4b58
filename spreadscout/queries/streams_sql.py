"""Reference SQL for the final output tables of the streaming queries."""

from spreadscout.queries.common_sql import (
    CURRENT_BOOKS,
    IS_ASK,
    IS_BID,
    LEDGER_COLUMNS,
    ORDER_COLUMNS,
    TRADES,
    hub_margins_sql,
)
from spreadscout.queries.files_sql import (
    HISTORY_FILES,
    HISTORY_RECORDS,
    IS_FLAT_LAYOUT,
    IS_HOME_REGION,
    ORDER_RECORDS,
    WALLET_RECORDS,
)

STREAM_ORDER_SNAPSHOTS = f"SELECT {ORDER_COLUMNS} FROM {ORDER_RECORDS}"

STREAM_LEDGER = f"""
SELECT DISTINCT {LEDGER_COLUMNS} FROM {WALLET_RECORDS}
WHERE transactionid NOT IN (SELECT transactionid FROM wallet_ledger)
"""

STREAM_HISTORY_REFRESH = f"""
WITH newest AS (
    SELECT path_item, file_path, recorded FROM {HISTORY_FILES}
    WHERE reason IS NULL AND ({IS_FLAT_LAYOUT} OR {IS_HOME_REGION})
    QUALIFY row_number() OVER (
        PARTITION BY path_item ORDER BY modified_at DESC, file_path DESC) = 1)
SELECT newest.path_item AS type_id, file_path, newest.recorded, count(trade_date) AS n_records,
    max(trade_date) AS last_date,
    avg(avg_price * volume) FILTER (trade_date >= '2024-01-25') AS volumeiskavg1week,
    avg(volume) FILTER (trade_date >= '2024-01-25') AS volumeunitsavg1week
FROM newest LEFT JOIN {HISTORY_RECORDS} USING (file_path) GROUP BY ALL
"""

STREAM_HUB_MARGINS = f"""
SELECT type_id, recorded, n_orders, hub_id, max_buy, min_sell, margin_actual
FROM {hub_margins_sql(CURRENT_BOOKS, "type_id, recorded")}
"""

STREAM_UNDERCUT_ALERTS = f"""
SELECT *, lag(recorded) OVER side AS previous_recorded, lag(best_price) OVER side AS previous_price
FROM (
    SELECT type_id, buy, recorded, if(buy, max(price), min(price)) AS best_price
    FROM market_orders WHERE price > 0 AND ({IS_ASK} OR {IS_BID}) GROUP BY type_id, buy, recorded)
WINDOW side AS (PARTITION BY type_id, buy ORDER BY recorded)
QUALIFY if(buy, best_price > previous_price, best_price < previous_price)
"""

STREAM_HOURLY_TRADES = f"""
SELECT type_id, transactiontype, date_trunc('hour', transactiondatetime) AS hour_start,
    count(*) AS n_trades, sum(quantity)::BIGINT AS units, sum(price * quantity) AS value_isk,
    min(price) AS low_price, max(price) AS high_price,
    last(price ORDER BY transactiondatetime, transactionid) AS last_price
FROM {TRADES} GROUP BY ALL
"""

STREAM_TRADING_SESSIONS = f"""
WITH pauses AS (
    SELECT *, transactiondatetime - lag(transactiondatetime) OVER (
        PARTITION BY type_id ORDER BY transactiondatetime) > INTERVAL 30 MINUTES AS after_pause
    FROM {TRADES}),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY type_id ORDER BY transactiondatetime) AS session_no
    FROM pauses)
SELECT type_id, min(transactiondatetime) AS first_trade, max(transactiondatetime) AS last_trade,
    count(*) AS n_trades, sum(if(is_buy, quantity, 0))::BIGINT AS bought_units,
    sum(if(is_buy, 0, quantity))::BIGINT AS sold_units
FROM numbered GROUP BY type_id, session_no
"""
