"""Reference SQL for the market history queries."""

from spreadscout.queries.common_sql import (
    PRICED_DAYS,
    enriched_history_sql,
    horizon_averages,
    last_days_predicate,
    most_traded,
)

_RETURNS = f"""(
    WITH days AS {PRICED_DAYS}
    SELECT days.type_id, days.trade_date, ln(days.avg_price / day_before.avg_price) AS change
    FROM days JOIN days day_before
        ON day_before.type_id = days.type_id AND day_before.trade_date = days.trade_date - 1)"""

HISTORY_QUALITY_REPORT = """
SELECT type_id, count(*) AS n_rows, count(DISTINCT trade_date) AS n_days,
    max(trade_date) - min(trade_date) + 1 - n_days AS n_missing_days,
    count(DISTINCT trade_date) FILTER (captures > 1) AS n_recaptured_days,
    count(*) FILTER (low_price + high_price + avg_price + volume IS NULL) AS n_incomplete,
    count(*) FILTER (high_price = low_price) AS n_flat,
    count(*) FILTER (high_price < low_price) AS n_inverted,
    count(*) FILTER (avg_price < low_price OR avg_price > high_price) AS n_avg_outside,
    count(*) FILTER (trade_date > '2024-01-31') AS n_future
FROM (
    SELECT *, count(DISTINCT recorded) OVER (PARTITION BY type_id, trade_date) AS captures
    FROM market_history)
GROUP BY type_id
"""

MULTI_HORIZON_AVERAGES = f"SELECT * FROM {horizon_averages('market_history')}"

ITEM_LIQUIDITY_RANKING = f"""
WITH month AS (
    SELECT type_id, avg(volume_isk) AS volume_isk, avg(volume) AS volume, avg(low_vol) AS low_vol,
        avg(high_vol) AS high_vol,
        row_number() OVER (ORDER BY avg(volume_isk) DESC NULLS LAST, type_id) AS rank_30day
    FROM {enriched_history_sql("market_history")} WHERE {last_days_predicate(30)} GROUP BY type_id),
fortnight AS (
    SELECT type_id, avg(avg_price * volume) AS volume_isk_14day,
        row_number() OVER (ORDER BY volume_isk_14day DESC NULLS LAST, type_id) AS rank_14day
    FROM market_history WHERE {last_days_predicate(14)} GROUP BY type_id)
SELECT type_id, type_name, volume_isk, volume, low_vol, high_vol, volume_isk_14day, rank_30day,
    rank_14day, coalesce(rank_14day <= 100 AND rank_30day > 100, false) AS lacks_book
FROM month LEFT JOIN fortnight USING (type_id) LEFT JOIN item_types USING (type_id)
"""

ROLLING_AVERAGES_BACKFILL = f"""
SELECT type_id, trade_date,
    avg(volume_isk) OVER week AS volume_isk_7day, avg(volume) OVER week AS volume_7day,
    avg(avg_price) OVER week AS avg_price_7day,
    least(avg(low_vol) OVER week, avg(high_vol) OVER week) AS limit_vol_7day,
    avg(volume_isk) OVER month AS volume_isk_30day, avg(volume) OVER month AS volume_30day,
    avg(avg_price) OVER month AS avg_price_30day,
    least(avg(low_vol) OVER month, avg(high_vol) OVER month) AS limit_vol_30day
FROM {enriched_history_sql("market_history")}
WINDOW week AS (PARTITION BY type_id ORDER BY trade_date RANGE INTERVAL 7 DAYS PRECEDING),
    month AS (PARTITION BY type_id ORDER BY trade_date RANGE INTERVAL 30 DAYS PRECEDING)
QUALIFY row_number() OVER (PARTITION BY type_id, trade_date) = 1
"""

DAILY_TOP_ITEMS = """
WITH lists AS (
    SELECT list_date, type_id,
        (row_number() OVER (
            PARTITION BY list_date ORDER BY avg(avg_price * volume) DESC NULLS LAST, type_id
        ))::INTEGER AS item_rank,
        avg(avg_price * volume) AS volume_isk_14day
    FROM (SELECT DISTINCT trade_date AS list_date FROM market_history)
    JOIN market_history ON trade_date BETWEEN list_date - 14 AND list_date
    GROUP BY list_date, type_id QUALIFY item_rank <= 100)
SELECT lists.*, day_before.item_rank AS previous_rank
FROM lists LEFT JOIN lists day_before
    ON day_before.type_id = lists.type_id AND day_before.list_date = lists.list_date - 1
"""

WEEKLY_PRICE_BARS = f"""
SELECT type_id, date_trunc('week', trade_date)::DATE AS week_start, count(*) AS n_days,
    arg_min(avg_price, trade_date) AS open_price, arg_max(avg_price, trade_date) AS close_price,
    min(low_price) AS low_price, max(high_price) AS high_price, sum(volume)::BIGINT AS volume,
    sum(avg_price * volume) AS volume_isk, volume_isk / nullif(sum(volume), 0) AS weighted_price
FROM {PRICED_DAYS} GROUP BY type_id, week_start
"""

FILLED_DAILY_PRICES = f"""
WITH days AS {PRICED_DAYS},
calendar AS (
    SELECT type_id,
        unnest(generate_series(min(trade_date), DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY type_id)
SELECT calendar.type_id, day AS trade_date, avg_price AS price,
    (day - days.trade_date)::INTEGER AS days_stale,
    if(days_stale = 0, coalesce(days.volume, 0), 0) AS volume
FROM calendar ASOF JOIN days ON calendar.type_id = days.type_id AND day >= days.trade_date
"""

PRICE_VOLATILITY = f"""
SELECT type_id, count(*) AS n_days, count(change) AS n_returns, stddev_samp(change) AS volatility,
    max(1 - avg_price / peak) AS max_drawdown
FROM (
    SELECT *, max(avg_price) OVER (PARTITION BY type_id ORDER BY trade_date) AS peak
    FROM {PRICED_DAYS})
LEFT JOIN {_RETURNS} USING (type_id, trade_date) GROUP BY type_id
"""

PRICE_SPIKES = f"""
SELECT type_id, trade_date, avg_price, count(*) OVER baseline AS n_baseline,
    median(avg_price) OVER baseline AS median_price, avg_price / median_price AS ratio,
    CASE WHEN avg_price > 1.5 * median_price THEN 'up'
        WHEN median_price > 1.5 * avg_price THEN 'down' END AS direction
FROM {PRICED_DAYS}
WINDOW baseline AS (
    PARTITION BY type_id ORDER BY trade_date
    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY n_baseline >= 10 AND direction IS NOT NULL
"""

SMOOTHED_PRICES = f"""
SELECT type_id, trade_date, avg_price,
    list_reduce(prices, lambda level, price: 0.25 * price + 0.75 * level) AS fast_price,
    list_reduce(prices, lambda level, price: 2 / 31 * price + 29 / 31 * level) AS slow_price
FROM (
    SELECT *, list(avg_price) OVER (PARTITION BY type_id ORDER BY trade_date) AS prices
    FROM {PRICED_DAYS})
"""

PRICE_TRENDS = f"""
SELECT type_id, count(*) AS n_days, exp(regr_slope(y, x)) AS daily_factor,
    exp(regr_intercept(y, x)) AS fitted_today, fitted_today * daily_factor AS projected_tomorrow
FROM (
    SELECT type_id, trade_date - DATE '2024-01-31' AS x, ln(avg_price) AS y
    FROM {PRICED_DAYS} WHERE {last_days_predicate(30)})
GROUP BY type_id HAVING n_days >= 5
"""

RETURN_CORRELATIONS = f"""
WITH changes AS {_RETURNS}
SELECT item.type_id, leader.type_id AS leader_id, count(*) AS n_days,
    corr(item.change, leader.change) AS correlation
FROM changes item JOIN changes leader USING (trade_date)
WHERE item.type_id <> leader.type_id AND leader.type_id IN (
    SELECT type_id FROM {most_traded("market_history", 30)} WHERE turnover IS NOT NULL)
GROUP BY ALL HAVING n_days >= 20 AND correlation >= 0.7 AND isfinite(correlation)
"""

COMOVING_ITEM_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED ({RETURN_CORRELATIONS}),
edges(here, there) AS (
    SELECT type_id, leader_id FROM links UNION SELECT leader_id, type_id FROM links),
reach(type_id, reached) AS (
    SELECT here, here FROM edges
    UNION SELECT type_id, there FROM reach JOIN edges ON here = reached)
SELECT type_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY type_id
"""
