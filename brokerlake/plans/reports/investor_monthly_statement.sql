-- uses: exact_call_fees
WITH months AS (
    SELECT inv_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*) AS trades,
           coalesce(sum(cost) FILTER (call_status = 'purchased'), 0) AS bought,
           coalesce(sum(cost) FILTER (call_status = 'sold'), 0) AS sold, coalesce(sum(fee), 0)::DOUBLE AS fees
    FROM exact_call_fees
    SEMI JOIN dim_investor USING (inv_id)
    WHERE date IS NOT NULL AND call_status IS NOT NULL AND cost IS NOT NULL
    GROUP BY ALL
)
SELECT inv_id, year, month, trades, bought::DOUBLE AS purchased_value, sold::DOUBLE AS sold_value, fees,
       (sum(bought - sold) OVER (PARTITION BY inv_id ORDER BY year, month))::DOUBLE AS net_invested
FROM months
