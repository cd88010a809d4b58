"""Reference SQL for the extension examples."""

from spreadscout.queries.common_sql import IS_ASK, IS_BID

CUSTOM_FEATURES = f"""
WITH books AS (
    SELECT type_id, count(DISTINCT location_id) AS numstations,
        median(price) FILTER {IS_BID} AS medianbid, min(price) FILTER {IS_ASK} AS ask
    FROM market_orders GROUP BY type_id),
days AS (
    SELECT type_id, max(high_price) - min(low_price) AS pricerange, avg(avg_price) AS average
    FROM market_history GROUP BY type_id)
SELECT type_id, numstations, pricerange, medianbid, ask / nullif(average, 0) AS askoveraverage
FROM books FULL JOIN days USING (type_id)
"""

CUSTOM_ROW_FUNCTION = """
SELECT type_id, trade_date, recorded, volume * share AS high_units,
    volume * (1 - share) AS low_units, split_kind
FROM (
    SELECT *,
        CASE WHEN low_price + high_price + avg_price + volume IS NULL THEN NULL
            WHEN high_price <= low_price THEN 'even'
            WHEN avg_price BETWEEN low_price AND high_price THEN 'solved'
            ELSE 'clamped' END AS split_kind,
        CASE WHEN split_kind = 'even' THEN 0.5
            WHEN split_kind IS NOT NULL
            THEN least(1, greatest(0, (avg_price - low_price) / (high_price - low_price)))
        END AS share
    FROM market_history)
"""
