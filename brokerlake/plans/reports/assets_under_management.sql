-- uses: share_movements
WITH quotes AS (SELECT stock_id, date, value FROM load_stock_spots WHERE value > 0),
traded AS (
    SELECT stock_id, date, sum(if(call_status = 'sold', -shares, shares)) AS shares FROM share_movements GROUP BY ALL
),
every_stock_every_day AS (
    SELECT date, coalesce(shares * value, 0) AS inflow,
           coalesce(sum(shares) OVER so_far * last_value(value IGNORE NULLS) OVER so_far, 0) AS worth
    FROM (SELECT stock_id, min(date) AS listed_on FROM quotes GROUP BY ALL)
    JOIN (SELECT DISTINCT date FROM quotes) ON date >= listed_on
    LEFT JOIN quotes USING (stock_id, date)
    LEFT JOIN traded USING (stock_id, date)
    WINDOW so_far AS (PARTITION BY stock_id ORDER BY date)
)
SELECT date, (sum(worth) - coalesce(lag(sum(worth)) OVER (ORDER BY date), 0))::DOUBLE AS change,
       sum(inflow)::DOUBLE AS net_inflow, sum(worth)::DOUBLE AS assets
FROM every_stock_every_day
GROUP BY date
