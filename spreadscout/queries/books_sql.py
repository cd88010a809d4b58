"""Reference SQL for the order book queries."""

from spreadscout.queries.common_sql import (
    CURRENT_BOOKS,
    IS_ASK,
    IS_BID,
    NOW,
    ORDER_OBSERVATIONS,
    SNAPSHOTS,
    hub_margins_sql,
    last_days_predicate,
)

_SPREAD_COLUMNS = (
    "best_ask - best_bid AS marginisk, marginisk / nullif(best_bid, 0) AS marginpercent"
)

_ORDER_CHANGES = f"""(
    SELECT *, lag(price) OVER life AS old_price, lag(volume) OVER life AS old_volume,
        row_number() OVER life AS step
    FROM {ORDER_OBSERVATIONS} WINDOW life AS (PARTITION BY type_id, order_id ORDER BY recorded))"""

CURRENT_ORDER_BOOKS = f"SELECT * FROM {CURRENT_BOOKS}"

ITEM_ORDER_BOOK = f"""
SELECT
    row_number() OVER (ORDER BY price, order_id, buy, volume, location_id, issued) AS book_position,
    price, order_id, buy, volume, location_id, issued
FROM {CURRENT_BOOKS} WHERE type_id = 500000
"""

SNAPSHOT_FRESHNESS = f"""
SELECT type_id, bool_or(listed.type_id IS NOT NULL) AS watched, count(recorded) AS n_snapshots,
    max(recorded) AS last_recorded, epoch({NOW} - last_recorded) / 60 AS minutes_stale,
    max(epoch(recorded - previous_recorded)) / 60 AS longest_gap_minutes
FROM {SNAPSHOTS}
FULL JOIN (SELECT DISTINCT type_id FROM watchlist WHERE list_name = 'turnover') listed
    USING (type_id)
GROUP BY 1
"""

HUB_MARGINS = f"""
SELECT type_id, hub_id, hub_orders, max_buy, min_sell, margin, margin_actual, net_return,
    n_active_orders
FROM {hub_margins_sql(CURRENT_BOOKS)}
"""

FEE_SENSITIVITY = f"""
SELECT type_id, fee_bp,
    min_sell * (1 - fee_bp / 1e4 - 0.012) - max_buy * (1 + fee_bp / 1e4) AS net_isk,
    net_isk / (max_buy * (1 + fee_bp / 1e4)) AS net_return,
    (min_sell * 0.988 - max_buy) / (min_sell + max_buy) AS break_even_fee
FROM (SELECT *, unnest([0, 100, 200, 260, 500]) AS fee_bp FROM {hub_margins_sql(CURRENT_BOOKS)})
WHERE min_sell > 0 AND max_buy > 0
"""

ALL_STATION_QUOTES = f"""
WITH book AS {CURRENT_BOOKS},
seen AS (
    SELECT type_id, station.location_id, price,
        NOT buy AND book.location_id = station.location_id AS is_ask,
        buy AND (book.location_id = station.location_id OR order_range = 'region') AS is_bid
    FROM (SELECT DISTINCT type_id, location_id FROM book) station JOIN book USING (type_id))
SELECT type_id, location_id, min(price) FILTER (is_ask) AS best_ask,
    max(price) FILTER (is_bid) AS best_bid, count(*) FILTER (is_ask) AS n_asks,
    count(*) FILTER (is_bid) AS n_bids, {_SPREAD_COLUMNS}
FROM seen GROUP BY type_id, location_id
"""

STATION_MARKET_SHARE = f"""
SELECT location_id, count(*) AS n_orders, count(DISTINCT type_id) AS n_items,
    count(DISTINCT type_id) FILTER (location_id = hub_id) AS n_hub_items,
    coalesce(sum(price * volume) FILTER (buy), 0) AS bid_isk,
    coalesce(sum(price * volume) FILTER (NOT buy), 0) AS ask_isk,
    count(*) / sum(count(*)) OVER () AS order_share
FROM {CURRENT_BOOKS} JOIN {hub_margins_sql(CURRENT_BOOKS)} USING (type_id) GROUP BY location_id
"""

SPREAD_HISTORY = f"""
SELECT type_id, recorded, min(price) FILTER {IS_ASK} AS best_ask,
    max(price) FILTER {IS_BID} AS best_bid, count(*) FILTER {IS_ASK} AS n_asks,
    count(*) FILTER {IS_BID} AS n_bids, {_SPREAD_COLUMNS}
FROM market_orders GROUP BY type_id, recorded
"""

BOOK_DEPTH = f"""
SELECT type_id, buy, row_number() OVER better AS price_level, price, count(*) AS n_orders,
    sum(volume)::BIGINT AS units, (sum(units) OVER better)::BIGINT AS cumulative_units,
    sum(price * units) OVER better AS cumulative_isk
FROM {CURRENT_BOOKS} WHERE price > 0 AND volume > 0 GROUP BY type_id, buy, price
WINDOW better AS (PARTITION BY type_id, buy ORDER BY if(buy, -price, price))
"""

FILL_COST = f"""
WITH wanted AS (
    SELECT type_id, avg(volume) AS wanted_units
    FROM market_history WHERE {last_days_predicate(7)} GROUP BY ALL),
offers AS (
    SELECT *, sum(volume) OVER cheaper - volume AS before,
        greatest(0, least(volume, wanted_units - before)) AS bought
    FROM market_orders JOIN wanted USING (type_id)
    WHERE NOT buy AND price > 0 AND volume > 0 AND wanted_units > 0
    WINDOW cheaper AS (PARTITION BY type_id, recorded ORDER BY price ROWS UNBOUNDED PRECEDING))
SELECT type_id, recorded, wanted_units, sum(bought) AS filled_units,
    sum(bought * price) AS cost_isk, cost_isk / filled_units AS mean_price, min(price) AS best_price
FROM offers GROUP BY type_id, recorded, wanted_units
"""

CROSS_STATION_ARBITRAGE = f"""
WITH best AS (
    SELECT type_id, location_id, buy, price, sum(volume)::BIGINT AS offered
    FROM {CURRENT_BOOKS} WHERE price > 0 AND volume > 0 GROUP BY type_id, location_id, buy, price
    QUALIFY rank() OVER (
        PARTITION BY type_id, location_id, buy ORDER BY if(buy, -price, price)) = 1)
SELECT type_id, asks.location_id AS from_id, bids.location_id AS to_id, asks.price AS ask,
    bids.price AS bid, bid * 0.988 - ask AS unit_profit, least(asks.offered, bids.offered) AS units,
    unit_profit * units AS profit_isk
FROM best asks JOIN best bids USING (type_id)
WHERE NOT asks.buy AND bids.buy AND from_id <> to_id AND unit_profit > 0
"""

ORDER_LIFECYCLES = f"""
SELECT type_id, order_id, min(recorded) AS first_seen, max(recorded) AS last_seen,
    count(*) AS n_sightings, first(price ORDER BY recorded) AS first_price,
    last(price ORDER BY recorded) AS last_price, count(*) FILTER (price <> old_price) AS n_reprices,
    sum(greatest(old_volume - volume, 0))::BIGINT AS units_filled,
    bool_or(next_recorded IS NULL) AS still_open
FROM {_ORDER_CHANGES} JOIN {SNAPSHOTS} USING (type_id, recorded) GROUP BY type_id, order_id
"""

ORDER_VERSIONS = f"""
WITH ends AS (
    SELECT type_id, order_id, last(next_recorded ORDER BY recorded) AS gone_at
    FROM {ORDER_OBSERVATIONS} JOIN {SNAPSHOTS} USING (type_id, recorded) GROUP BY type_id, order_id)
SELECT type_id, order_id, (row_number() OVER life)::INTEGER AS version_no, price, volume,
    recorded AS valid_from, coalesce(lead(recorded) OVER life, gone_at) AS valid_to
FROM {_ORDER_CHANGES} JOIN ends USING (type_id, order_id)
WHERE step = 1 OR price IS DISTINCT FROM old_price OR volume IS DISTINCT FROM old_volume
WINDOW life AS (PARTITION BY type_id, order_id ORDER BY recorded)
"""

SNAPSHOT_CHANGES = f"""
WITH earlier AS (
    SELECT type_id, order_id, next_recorded AS recorded, price, volume
    FROM {ORDER_OBSERVATIONS} JOIN {SNAPSHOTS} USING (type_id, recorded)),
pairs AS (
    SELECT type_id, recorded, earlier.order_id AS was, later.order_id AS is_now,
        earlier.price <> later.price AS repriced, earlier.volume - later.volume AS decrease
    FROM earlier FULL JOIN {ORDER_OBSERVATIONS} later USING (type_id, order_id, recorded))
SELECT type_id, recorded, previous_recorded, count(is_now) FILTER (was IS NULL) AS n_new,
    count(was) FILTER (is_now IS NULL) AS n_gone, count(*) FILTER (was = is_now) AS n_stayed,
    count(*) FILTER (repriced) AS n_repriced, sum(greatest(decrease, 0))::BIGINT AS units_filled
FROM {SNAPSHOTS} LEFT JOIN pairs USING (type_id, recorded)
WHERE previous_recorded IS NOT NULL GROUP BY ALL
"""
