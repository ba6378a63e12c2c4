-- uses: approved_email_providers, load_exchange_rates, dim_sales_team, enrich_calls
SELECT 'approved_email_providers' AS table_name, count(*) AS row_count FROM approved_email_providers
UNION ALL SELECT 'stock_spots', count(*) FROM load_stock_spots
UNION ALL SELECT 'exchange_rates', count(*) FROM load_exchange_rates
UNION ALL SELECT 'dim_state', count(*) FROM dim_state
UNION ALL SELECT 'dim_investor', count(*) FROM dim_investor
UNION ALL SELECT 'dim_broker', count(*) FROM dim_broker
UNION ALL SELECT 'dim_sales_team', count(*) FROM dim_sales_team
UNION ALL SELECT 'fact_broker_in_team', count(*) FROM fact_broker_in_team
UNION ALL SELECT 'dim_stock', count(*) FROM dim_stock
UNION ALL SELECT 'dim_call', count(*) FROM dim_call
UNION ALL SELECT 'fact_call', count(*) FROM fact_call
