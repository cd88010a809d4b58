"""Subqueries and predicates shared by the reference SQL statements."""

IS_ASK = "(NOT buy AND location_id = 60004588)"
IS_BID = "(buy AND (location_id = 60004588 OR order_range = 'region'))"
NOW = "TIMESTAMP '2024-01-31 12:00:00'"

DAILY_VALUE_COLUMNS = "low_price, high_price, avg_price, volume, order_count"
ORDER_COLUMNS = """order_id, type_id, type_name, buy, price, volume, volume_entered, min_volume,
    duration, order_range, issued, location_id, location_name, recorded"""
LEDGER_COLUMNS = """transactionid, transactiondatetime, typeid, quantity, price, clientid,
    clienttypeid, stationid, journaltransactionid, transactiontype, clientname, transactionfor"""

CURRENT_BOOKS = """(
    SELECT * FROM market_orders QUALIFY recorded = max(recorded) OVER (PARTITION BY type_id))"""

LATEST_CAPTURES = """(
    SELECT * FROM market_history
    QUALIFY row_number() OVER (PARTITION BY type_id, trade_date ORDER BY recorded DESC) = 1)"""

PRICED_DAYS = f"(SELECT * FROM {LATEST_CAPTURES} WHERE avg_price > 0)"

ORDER_OBSERVATIONS = """(
    SELECT type_id, order_id, recorded, min(price) AS price, min(volume) AS volume
    FROM market_orders WHERE order_id IS NOT NULL GROUP BY ALL)"""

SNAPSHOTS = """(
    SELECT *, lag(recorded) OVER item AS previous_recorded,
        lead(recorded) OVER item AS next_recorded
    FROM (SELECT DISTINCT type_id, recorded FROM market_orders)
    WINDOW item AS (PARTITION BY type_id ORDER BY recorded))"""

TRADES = """(
    SELECT DISTINCT *, typeid AS type_id, transactiontype = 'buy' AS is_buy FROM wallet_ledger
    WHERE quantity > 0 AND price > 0 AND transactiontype IN ('buy', 'sell'))"""


def enriched_history_sql(history: str) -> str:
    """Build a subquery that adds turnover and the high/low volume split to history rows."""
    return f"""(
    SELECT *, avg_price * volume AS volume_isk,
        volume * (avg_price - low_price) / nullif(high_price - low_price, 0) AS high_vol,
        volume - high_vol AS low_vol
    FROM {history})"""


def last_days_predicate(days: int) -> str:
    """Build a predicate matching trade dates from `days` days ago through today, inclusive."""
    return f"trade_date BETWEEN DATE '2024-01-31' - {days} AND DATE '2024-01-31'"


def most_traded(history: str, days: int) -> str:
    """Build a subquery for the top 100 items by mean turnover."""
    return f"""(
    SELECT type_id, avg(avg_price * volume) AS turnover FROM {history} WHERE {last_days_predicate(days)}
    GROUP BY type_id ORDER BY turnover DESC NULLS LAST, type_id LIMIT 100)"""


def horizon_averages(history: str) -> str:
    """Build a subquery for each item's averages over 1, 7, 14 and 30 days."""
    columns = []
    for days in (1, 7, 14, 30):
        for metric in ("volume_isk", "volume", "low_vol", "high_vol", "avg_price"):
            columns.append(
                f"avg({metric}) FILTER ({last_days_predicate(days)}) AS {metric}_{days}day"
            )
        columns.append(
            f"least(low_vol_{days}day, high_vol_{days}day) AS limit_vol_{days}day"
        )
    return f"""(
    SELECT type_id, {", ".join(columns)}
    FROM {enriched_history_sql(history)} WHERE {last_days_predicate(30)} GROUP BY type_id)"""


def hub_margins_sql(orders: str, key: str = "type_id") -> str:
    """Build a subquery for each order book's trade hub and the margins at that hub."""
    return f"""(
    WITH book AS (SELECT * FROM {orders}),
    hub AS (
        SELECT {key}, location_id AS hub_id, count(*) AS hub_orders
        FROM book GROUP BY {key}, location_id
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY hub_orders DESC, hub_id) = 1)
    SELECT {key}, hub_id, hub_orders, count(*) AS n_orders, count(issued) AS n_active_orders,
        max(price) FILTER (buy) AS max_buy,
        min(price) FILTER (NOT buy AND location_id = hub_id) AS min_sell,
        (min_sell - max_buy) / nullif(max_buy, 0) AS margin,
        (min_sell * 0.962 - max_buy * 1.026) / nullif(max_buy, 0) * 1.026 AS margin_actual,
        (min_sell * 0.962 - max_buy * 1.026) / nullif(max_buy * 1.026, 0) AS net_return
    FROM book JOIN hub USING ({key}) GROUP BY {key}, hub_id, hub_orders)"""
