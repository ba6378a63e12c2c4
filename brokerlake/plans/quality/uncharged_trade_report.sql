-- uses: exact_call_fees
WITH trades AS (
    SELECT *, stock_id IN (SELECT num FROM raw_stocks) AS listed
    FROM exact_call_fees
    JOIN surrogate_keys USING (call_id)
    JOIN parse_trade_values USING (seq_no)
    WHERE call_status IS NOT NULL
),
losses AS (
    SELECT date, cost, 'fee' AS loss,
           CASE WHEN unit IS NULL THEN 'unreadable_value'
                WHEN cost IS NOT NULL THEN if(date IS NULL, 'no_date', 'no_exchange_rate')
                WHEN price IS NOT NULL THEN 'excessive_value'
                WHEN stock_id IS NULL THEN 'no_stock'
                WHEN NOT listed THEN 'unknown_stock'
                ELSE if(date IS NULL, 'no_date', 'no_price') END AS cause
    FROM trades
    WHERE fee IS NULL
    UNION ALL
    SELECT date, cost, 'commission',
           CASE WHEN stock_id IS NULL THEN 'no_stock'
                WHEN NOT listed THEN 'unknown_stock'
                WHEN stock_type IS NULL THEN 'no_stock_type'
                WHEN unit = 'shares' AND price = 0 THEN 'zero_price' END
    FROM trades
    WHERE fee IS NOT NULL AND commission = 0
)
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, loss, cause,
       count(*) AS trades, coalesce(sum(cost), 0)::DOUBLE AS traded_value
FROM losses
WHERE cause IS NOT NULL
GROUP BY ALL
