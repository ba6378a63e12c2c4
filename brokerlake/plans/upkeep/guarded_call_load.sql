-- uses: fact_call, parse_trade_values, dim_investor, dim_broker, dim_stock
WITH judged AS (
    SELECT call_id,
           CASE WHEN inv_id IS NOT NULL AND inv_id NOT IN (SELECT inv_id FROM dim_investor) THEN 'unknown_investor'
                WHEN broker_id IS NOT NULL AND broker_id NOT IN (SELECT broker_id FROM dim_broker) THEN 'unknown_broker'
                WHEN stock_id IS NOT NULL AND stock_id NOT IN (SELECT stock_id FROM dim_stock) THEN 'unknown_stock'
                WHEN value IS NOT NULL AND unit IS NULL THEN 'bad_value' END AS reason
    FROM fact_call
    JOIN surrogate_keys USING (call_id)
    JOIN parse_trade_values USING (seq_no)
)
SELECT call_id, if(reason IS NULL, 'loaded', 'quarantined') AS outcome, reason
FROM judged
