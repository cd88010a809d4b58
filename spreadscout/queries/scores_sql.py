"""Reference SQL for the feature and scoring queries."""

from spreadscout.queries.common_sql import (
    CURRENT_BOOKS,
    IS_ASK,
    IS_BID,
    LATEST_CAPTURES,
    NOW,
    enriched_history_sql,
    horizon_averages,
    hub_margins_sql,
    most_traded,
)
from spreadscout.queries.loads_sql import (
    ENRICHED_HISTORY,
    LOAD_HISTORY_FILES,
    LOAD_SIDE_FILES,
    LOADED_ORDERS,
)


def _station_features_sql(orders: str, history: str) -> str:
    return f"""
WITH asks AS (
    SELECT type_id, min(price) AS best_ask, count(order_id) AS n, max(issued) AS newest
    FROM {orders} WHERE {IS_ASK} GROUP BY ALL),
bids AS (
    SELECT type_id, max(price) AS best_bid, count(order_id) AS n, max(issued) AS newest
    FROM {orders} WHERE {IS_BID} GROUP BY ALL),
week AS (
    SELECT type_id, avg(avg_price * volume) AS isk, avg(volume) AS units
    FROM {history} WHERE trade_date >= '2024-01-25' GROUP BY ALL)
SELECT type_id, best_ask, best_bid, best_ask - best_bid AS marginisk,
    marginisk / nullif(best_bid, 0) AS marginpercent,
    isk AS volumeiskavg1week, units AS volumeunitsavg1week,
    asks.n AS numcompetingsellorders, bids.n AS numcompetingbuyorders,
    epoch({NOW} - asks.newest) / 60 AS minutessincesellupdate,
    epoch({NOW} - bids.newest) / 60 AS minutessincebuyupdate
FROM asks FULL JOIN bids USING (type_id) FULL JOIN week USING (type_id)
"""


def _drop_quote_columns(features: str) -> str:
    return f"SELECT * EXCLUDE (best_ask, best_bid) FROM ({features})"


def _top_books_sql(history: str) -> str:
    return f"{LOAD_SIDE_FILES} AND path_item IN (SELECT type_id FROM {most_traded(history, 30)})"


def _opportunities_sql(history: str, books: str) -> str:
    return f"""
SELECT type_id, type_name, averages.* EXCLUDE (type_id), max_buy, min_sell, margin, margin_actual,
    n_active_orders, margin_actual * limit_vol_7day * avg_price_7day AS margin_isk_7day
FROM {most_traded(history, 14)}
JOIN {horizon_averages(history)} averages USING (type_id)
LEFT JOIN item_types USING (type_id)
LEFT JOIN {hub_margins_sql(books)} USING (type_id)
"""


STATION_FEATURES = _drop_quote_columns(
    _station_features_sql("market_orders", "market_history")
)

STATION_FEATURES_LATEST = _station_features_sql(CURRENT_BOOKS, "market_history")

WATCHLIST_FEATURES = f"""
SELECT * FROM (SELECT DISTINCT type_id FROM watchlist WHERE list_name = 'turnover')
LEFT JOIN item_types USING (type_id) LEFT JOIN ({STATION_FEATURES}) USING (type_id)
"""

STATION_FEATURES_FROM_FILES = f"""
WITH loaded AS MATERIALIZED {LOADED_ORDERS}
{_drop_quote_columns(_station_features_sql("loaded", f"({LOAD_HISTORY_FILES})"))}
"""

TOP_ITEM_BOOKS = _top_books_sql("market_history")

OPPORTUNITY_FEATURES = _opportunities_sql("market_history", CURRENT_BOOKS)

OPPORTUNITY_FEATURES_FROM_FILES = f"""
WITH landed AS MATERIALIZED (
    SELECT * EXCLUDE (volume_isk, high_vol, low_vol) FROM ({ENRICHED_HISTORY}))
{_opportunities_sql("landed", f"({_top_books_sql('landed')})")}
"""

EXPECTED_PROFIT_HISTORY = f"""
SELECT book.type_id, book.recorded, hub_id, max_buy, min_sell, margin_actual,
    least(avg(low_vol), avg(high_vol)) AS limit_vol_7day, avg(avg_price) AS avg_price_7day,
    margin_actual * limit_vol_7day * avg_price_7day AS margin_isk_7day
FROM {hub_margins_sql("market_orders", "type_id, recorded")} book
LEFT JOIN {enriched_history_sql("market_history")} history ON history.type_id = book.type_id
    AND trade_date BETWEEN book.recorded::DATE - 8 AND book.recorded::DATE - 1
GROUP BY book.type_id, book.recorded, hub_id, max_buy, min_sell, margin_actual
"""

BUDGET_ALLOCATION = f"""
WITH candidates AS (
    SELECT type_id, net_return, max_buy * 1.026 * limit_vol_7day AS capacity_isk
    FROM {hub_margins_sql(CURRENT_BOOKS)} JOIN {horizon_averages("market_history")} USING (type_id)
    WHERE max_buy > 0 AND net_return > 0 AND capacity_isk > 0)
SELECT type_id, row_number() OVER ahead AS priority, net_return, capacity_isk,
    least(capacity_isk, greatest(0, 5e9 - coalesce(sum(capacity_isk) OVER ahead, 0)))
        AS allocated_isk,
    allocated_isk * net_return AS profit_isk
FROM candidates
WINDOW ahead AS (
    ORDER BY round(net_return, 9) DESC, type_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

STRATEGY_BACKTEST = f"""
WITH plans AS (
    SELECT *, recorded::DATE + 1 AS trade_date, margin_isk_7day AS expected_isk
    FROM ({EXPECTED_PROFIT_HISTORY})
    QUALIFY recorded = max(recorded) OVER (PARTITION BY type_id, recorded::DATE)),
days AS (
    SELECT *, volume * CASE WHEN low_price + high_price + avg_price IS NULL THEN NULL
            WHEN high_price <= low_price THEN 0.5
            ELSE least(1, greatest(0, (avg_price - low_price) / (high_price - low_price)))
        END AS high_units, volume - high_units AS low_units
    FROM {LATEST_CAPTURES}),
picks AS (
    SELECT trade_date, type_id, expected_isk,
        if(low_price <= max_buy AND low_units IS NOT NULL, least(limit_vol_7day, low_units), 0)
            AS bought_units,
        if(high_price >= min_sell AND high_units IS NOT NULL, least(bought_units, high_units), 0)
            AS sold_units,
        if(bought_units = 0, 0, sold_units * min_sell * 0.962 - bought_units * max_buy * 1.026
            + (bought_units - sold_units) * low_price * 0.988) AS realized_isk
    FROM plans LEFT JOIN days USING (type_id, trade_date)
    WHERE trade_date <= DATE '2024-01-31' AND max_buy > 0 AND limit_vol_7day > 0
        AND expected_isk >= 1)
SELECT trade_date, type_id, row_number() OVER best AS pick_rank, expected_isk, bought_units,
    sold_units, realized_isk, sum(realized_isk) OVER best AS top_realized_isk
FROM picks WINDOW best AS (PARTITION BY trade_date ORDER BY round(expected_isk) DESC, type_id)
"""
