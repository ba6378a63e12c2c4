-- uses: dim_investor, dim_broker, dim_stock, dim_call
WITH limited (table_name, column_name, texts) AS (
    SELECT 'dim_investor', 'first_name', list(first_name) FROM dim_investor
    UNION ALL SELECT 'dim_investor', 'last_name', list(last_name) FROM dim_investor
    UNION ALL SELECT 'dim_investor', 'email', list(email) FROM dim_investor
    UNION ALL SELECT 'dim_investor', 'phone', list(phone) FROM dim_investor
    UNION ALL SELECT 'dim_broker', 'first_name', list(first_name) FROM dim_broker
    UNION ALL SELECT 'dim_broker', 'last_name', list(last_name) FROM dim_broker
    UNION ALL SELECT 'dim_stock', 'stock_name', list(stock_name) FROM dim_stock
    UNION ALL SELECT 'dim_stock', 'stock_type', list(stock_type) FROM dim_stock
    UNION ALL SELECT 'dim_state', 'state_name', list(state_name) FROM dim_state
    UNION ALL SELECT 'dim_state', 'cur', list(cur) FROM dim_state
    UNION ALL SELECT 'dim_call', 'comments', list(comments) FROM dim_call
)
SELECT table_name, column_name, 'too_long' AS rule,
       coalesce(len([text FOR text IN texts IF length(rtrim(text, ' ')) > 50]), 0) AS n
FROM limited
UNION ALL SELECT 'raw_brokers', 'managerid', 'required', count(*) FROM raw_brokers WHERE managerid IS NULL
UNION ALL SELECT 'raw_calls', 'value', 'malformed', count(value) FROM parse_trade_values WHERE unit IS NULL
