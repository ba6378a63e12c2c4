-- uses: enrich_calls
WITH days AS (SELECT date, count(*) AS calls FROM raw_calls WHERE date IS NOT NULL GROUP BY date),
today AS (
    SELECT max(date) FROM days WHERE calls >= (SELECT least(greatest(3, median(calls) / 10), max(calls)) FROM days)
),
last_trades AS (
    SELECT inv_id, broker_id, date AS last_trade,
           coalesce(sum(cost) OVER (PARTITION BY inv_id), 0)::DOUBLE AS traded_value,
           ((FROM today) - date)::INTEGER AS idle_days, team_id
    FROM enrich_calls
    WHERE date <= (FROM today) AND call_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inv_id ORDER BY date DESC, call_id DESC) = 1
)
SELECT *
FROM (SELECT inv_id, first_name, last_name, phone FROM dim_investor)
JOIN last_trades USING (inv_id)
WHERE idle_days >= 90
