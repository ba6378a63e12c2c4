-- uses: enrich_calls
SELECT broker_id, stock_id, date, call_status, cost, count(*) AS calls,
       coalesce(sum(cost * rate) FILTER (stock_id IS NOT NULL AND call_status IS NOT NULL), 0) AS commission,
       100 + commission AS salary
FROM (SELECT *, if(lower(rtrim(stock_type, ' ')) = 'blue chip stock', 0.01, 0.5) AS rate FROM enrich_calls)
GROUP BY 1, 2, 3, 4, 5
