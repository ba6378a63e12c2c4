-- uses: approved_email_providers, dim_investor, dim_broker, dim_sales_team, dim_stock, dim_call
WITH keys (table_name, column_name, value) AS (
    SELECT 'approved_email_providers', 'provider', provider FROM approved_email_providers
    UNION ALL SELECT 'dim_state', 'state_id', state_id::VARCHAR FROM dim_state
    UNION ALL SELECT 'dim_investor', 'inv_id', inv_id::VARCHAR FROM dim_investor
    UNION ALL SELECT 'dim_broker', 'broker_id', broker_id::VARCHAR FROM dim_broker
    UNION ALL SELECT 'dim_sales_team', 'team_id', team_id::VARCHAR FROM dim_sales_team
    UNION ALL SELECT 'dim_stock', 'stock_id', stock_id::VARCHAR FROM dim_stock
    UNION ALL SELECT 'dim_call', 'call_id', call_id::VARCHAR FROM dim_call
    UNION ALL SELECT 'raw_brokers', 'name', name FROM raw_brokers
    UNION ALL SELECT 'dim_stock', 'stock_name', stock_name FROM dim_stock
    UNION ALL SELECT 'dim_state', 'state_name', state_name FROM dim_state
)
SELECT table_name, column_name, lower(rtrim(value, ' ')) AS key_value, count(*) AS n
FROM keys
WHERE value IS NOT NULL
GROUP BY ALL
HAVING n > 1
