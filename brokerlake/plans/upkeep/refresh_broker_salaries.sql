-- uses: mart_broker_salaries, incremental_call_load
WITH calls AS (
    SELECT broker_id, stock_id, date, call_status, cost FROM enrich_calls
    UNION ALL
    SELECT broker_id, stock_id, date, call_status, cost FROM incremental_call_load
),
pay_groups AS (
    SELECT broker_id, date,
           100 + coalesce(sum(cost * if(lower(rtrim(stock_type, ' ')) = 'blue chip stock', 0.01, 0.5))
                              FILTER (stock_id IS NOT NULL AND call_status IS NOT NULL), 0) AS pay
    FROM calls
    LEFT JOIN dim_stock USING (stock_id)
    GROUP BY broker_id, stock_id, date, call_status, cost
),
rebuilt AS (SELECT broker_id, month(date)::INTEGER AS month, sum(pay)::DOUBLE AS salary FROM pay_groups GROUP BY ALL)
SELECT rebuilt.broker_id, rebuilt.month, earlier.salary AS old_salary, rebuilt.salary
FROM rebuilt
LEFT JOIN mart_broker_salaries AS earlier
    ON rebuilt.broker_id IS NOT DISTINCT FROM earlier.broker_id AND rebuilt.month IS NOT DISTINCT FROM earlier.month
