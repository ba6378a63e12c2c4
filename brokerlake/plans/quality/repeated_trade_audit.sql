-- uses: dim_call, fact_call
SELECT min(call_id) AS first_call_id, date, broker_id, inv_id, stock_id, call_status, cost, count(*) AS calls,
       (sum(cost) - cost)::DOUBLE AS excess_cost
FROM dim_call
JOIN fact_call USING (call_id)
WHERE date IS NOT NULL AND broker_id IS NOT NULL AND inv_id IS NOT NULL AND stock_id IS NOT NULL
  AND call_status IS NOT NULL AND cost IS NOT NULL
GROUP BY date, broker_id, inv_id, stock_id, call_status, cost
HAVING calls > 1
