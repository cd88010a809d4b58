"""SQL definitions of the expected wallet query results."""

from spreadscout.queries.common_sql import (
    CURRENT_BOOKS,
    IS_BID,
    LATEST_CAPTURES,
    LEDGER_COLUMNS,
    PRICED_DAYS,
    SNAPSHOTS,
    TRADES,
)
from spreadscout.queries.files_sql import WALLET_RECORDS

_HIGH_WATER_MARK = "(SELECT coalesce(max(transactionid), 0) FROM wallet_ledger)"

STAGE_TRANSACTIONS_CSV = (
    f"SELECT file_path, {LEDGER_COLUMNS}, note FROM {WALLET_RECORDS}"
)

SYNC_LEDGER = f"""
SELECT {LEDGER_COLUMNS} FROM wallet_ledger
UNION ALL (
    SELECT {LEDGER_COLUMNS} FROM {WALLET_RECORDS}
    WHERE transactionid NOT IN (SELECT transactionid FROM wallet_ledger)
    QUALIFY rank() OVER (PARTITION BY transactionid ORDER BY modified_at, file_path) = 1)
"""

LEDGER_HIGH_WATER_APPEND = f"""
SELECT {LEDGER_COLUMNS}, file_path,
    greatest({_HIGH_WATER_MARK}, max(transactionid) OVER earlier_pulls) AS high_water
FROM {WALLET_RECORDS}
WINDOW earlier_pulls AS (
    ORDER BY modified_at, file_path RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
QUALIFY transactionid > high_water
"""

LEDGER_RECONCILIATION = f"""
WITH kept AS (SELECT transactionid, count(*) AS n FROM wallet_ledger GROUP BY ALL),
pulled AS (
    SELECT transactionid, count(*) AS n, count(DISTINCT file_path) AS files,
        min(modified_at) AS first_pulled
    FROM {WALLET_RECORDS} GROUP BY ALL)
SELECT transactionid, coalesce(kept.n, 0) AS n_stored, coalesce(pulled.n, 0) AS n_pulled,
    coalesce(files, 0) AS n_files, first_pulled,
    CASE WHEN kept.n = 1 THEN 'stored' WHEN kept.n > 1 THEN 'doubled'
        WHEN transactionid > {_HIGH_WATER_MARK} THEN 'new' ELSE 'late' END AS status
FROM kept FULL JOIN pulled USING (transactionid)
"""

LEDGER_DAILY_POSITIONS = f"""
SELECT *, (sum(bought_units - sold_units) OVER so_far)::BIGINT AS position_units,
    sum(received_isk - spent_isk) OVER so_far AS cash_isk
FROM (
    SELECT type_id, transactiondatetime::DATE AS trade_date,
        sum(if(is_buy, quantity, 0))::BIGINT AS bought_units,
        sum(if(is_buy, 0, quantity))::BIGINT AS sold_units,
        sum(if(is_buy, price * quantity * 1.026, 0)) AS spent_isk,
        sum(if(is_buy, 0, price * quantity * 0.962)) AS received_isk
    FROM {TRADES} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY type_id ORDER BY trade_date)
"""

FIFO_REALIZED_PROFIT = f"""
WITH spans AS (
    SELECT *, sum(quantity) OVER side AS last_unit, sum(quantity) OVER side - quantity AS before
    FROM {TRADES}
    WINDOW side AS (PARTITION BY type_id, is_buy ORDER BY transactiondatetime, transactionid)),
matches AS (
    SELECT sale.*, lot.price AS lot_price,
        if(lot.price IS NULL, 0,
            least(sale.last_unit, lot.last_unit) - greatest(sale.before, lot.before)) AS units
    FROM (SELECT * FROM spans WHERE NOT is_buy) sale
    LEFT JOIN (SELECT * FROM spans WHERE is_buy) lot
        ON lot.type_id = sale.type_id
        AND lot.before < sale.last_unit AND sale.before < lot.last_unit)
SELECT transactionid, type_id, quantity, sum(units)::BIGINT AS matched_units,
    count(lot_price) AS n_lots, coalesce(sum(units * lot_price), 0) * 1.026 AS cost_isk,
    matched_units * price * 0.962 AS proceeds_isk, proceeds_isk - cost_isk AS profit_isk
FROM matches GROUP BY transactionid, type_id, quantity, price
"""

AVERAGE_COST_BASIS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *,
        row_number() OVER (PARTITION BY type_id ORDER BY transactiondatetime, transactionid) AS step
    FROM {TRADES}),
states(type_id, step, transactionid, stock, cost, uncovered) AS (
    SELECT DISTINCT type_id, 0::BIGINT, NULL::BIGINT, 0::BIGINT, 0::DOUBLE, 0::BIGINT FROM numbered
    UNION ALL
    SELECT trade.type_id, trade.step, trade.transactionid,
        if(is_buy, stock + quantity, greatest(stock - quantity, 0)),
        if(is_buy, (stock * cost + quantity * price) / (stock + quantity), cost),
        if(is_buy, 0, greatest(quantity - stock, 0))
    FROM states JOIN numbered trade
        ON trade.type_id = states.type_id AND trade.step = states.step + 1)
SELECT transactionid, type_id, stock AS stock_units, if(stock > 0, cost, NULL) AS average_cost,
    uncovered AS uncovered_units, average_cost * 1.026 / 0.962 AS break_even_price
FROM states WHERE step > 0
"""

TRADES_AGAINST_QUOTES = f"""
WITH timed AS (
    SELECT trade.*, snapshot.recorded AS quote_time
    FROM {TRADES} trade ASOF LEFT JOIN {SNAPSHOTS} snapshot
        ON trade.type_id = snapshot.type_id AND trade.transactiondatetime >= snapshot.recorded)
SELECT transactionid, trade.type_id, quote_time,
    min(book.price) FILTER (NOT buy AND location_id = stationid) AS best_ask,
    max(book.price) FILTER (buy AND (location_id = stationid OR order_range = 'region'))
        AS best_bid,
    if(is_buy, best_ask - trade.price, trade.price - best_bid) * quantity AS edge_isk
FROM timed trade
LEFT JOIN market_orders book ON book.type_id = trade.type_id AND book.recorded = quote_time
GROUP BY transactionid, trade.type_id, quote_time, is_buy, trade.price, quantity
"""

OWN_MARKET_SHARE = f"""
SELECT own.*, volume AS market_units, avg_price AS market_price,
    own_units / nullif(volume, 0) AS volume_share, own_price / nullif(avg_price, 0) AS price_ratio
FROM (
    SELECT type_id, transactiondatetime::DATE AS trade_date, transactiontype,
        sum(quantity)::BIGINT AS own_units, sum(price * quantity) / sum(quantity) AS own_price
    FROM {TRADES} GROUP BY ALL) own
LEFT JOIN {LATEST_CAPTURES} USING (type_id, trade_date)
"""

INVENTORY_VALUATION = f"""
WITH stock AS (
    SELECT type_id, sum(if(is_buy, quantity, -quantity))::BIGINT AS position_units
    FROM {TRADES} GROUP BY ALL),
bids AS (
    SELECT type_id, max(price) AS bid
    FROM {CURRENT_BOOKS} WHERE {IS_BID} AND price > 0 GROUP BY ALL),
traded AS (
    SELECT type_id, arg_max(avg_price, trade_date) AS last_price
    FROM {PRICED_DAYS} WHERE trade_date <= '2024-01-31' GROUP BY ALL)
SELECT type_id, type_name, position_units, coalesce(bid, last_price) AS unit_price,
    CASE WHEN bid > 0 THEN 'bid' WHEN last_price > 0 THEN 'history' ELSE 'none' END AS price_source,
    position_units * unit_price AS value_isk
FROM stock
LEFT JOIN bids USING (type_id) LEFT JOIN traded USING (type_id) LEFT JOIN item_types USING (type_id)
WHERE position_units > 0
"""

TOP_COUNTERPARTIES = f"""
WITH clients AS (
    SELECT type_id, transactiontype, clientid, count(*) AS n_trades, sum(quantity)::BIGINT AS units,
        sum(price * quantity) AS value_isk,
        units / sum(units) OVER (PARTITION BY type_id, transactiontype) AS unit_share
    FROM {TRADES} GROUP BY type_id, transactiontype, clientid)
SELECT type_id, transactiontype, (row_number() OVER side)::INTEGER AS client_rank,
    clientid, n_trades, units, value_isk, unit_share
FROM clients WHERE clientid IS NOT NULL
WINDOW side AS (PARTITION BY type_id, transactiontype ORDER BY units DESC, clientid)
QUALIFY client_rank <= 3
"""
