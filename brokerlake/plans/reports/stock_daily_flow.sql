-- uses: enrich_calls
WITH days AS (
    SELECT stock_id, date, count(*) AS trades, coalesce(sum(cost) FILTER (call_status = 'purchased'), 0) AS bought,
           coalesce(sum(cost) FILTER (call_status = 'sold'), 0) AS sold
    FROM enrich_calls
    WHERE stock_id IS NOT NULL AND date IS NOT NULL AND call_status IS NOT NULL AND cost IS NOT NULL
    GROUP BY ALL
)
SELECT stock_id, date, trades, bought::DOUBLE AS purchased_value, sold::DOUBLE AS sold_value,
       (bought - sold)::DOUBLE AS net_flow,
       (SELECT sum(bought - sold)::DOUBLE
        FROM days AS recent
        WHERE recent.stock_id = days.stock_id AND recent.date BETWEEN days.date - 6 AND days.date) AS net_flow_7d
FROM days
