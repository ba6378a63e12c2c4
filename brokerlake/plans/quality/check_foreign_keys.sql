-- uses: dim_sales_team, dim_broker, dim_investor, dim_stock, dim_call, fact_call
WITH orphans (table_name, column_name, key_value) AS (
    SELECT 'fact_broker_in_team', 'team_id', team_id FROM fact_broker_in_team ANTI JOIN dim_sales_team USING (team_id)
    UNION ALL
    SELECT 'fact_broker_in_team', 'broker_id', broker_id FROM fact_broker_in_team ANTI JOIN dim_broker USING (broker_id)
    UNION ALL SELECT 'fact_call', 'call_id', call_id FROM fact_call ANTI JOIN dim_call USING (call_id)
    UNION ALL SELECT 'fact_call', 'inv_id', inv_id FROM fact_call ANTI JOIN dim_investor USING (inv_id)
    UNION ALL SELECT 'fact_call', 'broker_id', broker_id FROM fact_call ANTI JOIN dim_broker USING (broker_id)
    UNION ALL SELECT 'fact_call', 'stock_id', stock_id FROM fact_call ANTI JOIN dim_stock USING (stock_id)
)
SELECT *, count(*) AS n
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY ALL
