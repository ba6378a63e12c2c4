-- uses: resolve_broker_refs, resolve_stock_refs, parse_trade_values
WITH kinds (seq_no, column_name, kind) AS (
    SELECT seq_no, 'broker',
           CASE WHEN broker IS NULL THEN 'missing'
                WHEN regexp_full_match(broker, ' *[+-]?[0-9]{1,18} *') THEN 'id'
                ELSE if(broker_id IS NULL, 'unmatched', 'name') END
    FROM resolve_broker_refs
    UNION ALL
    SELECT seq_no, 'stock',
           CASE WHEN stock IS NULL THEN 'missing'
                WHEN regexp_full_match(stock, ' *[+-]?[0-9]{1,18} *') THEN if(stock_id IS NULL, 'zero', 'id')
                ELSE if(stock_id IS NULL, 'note', 'name') END
    FROM resolve_stock_refs
    UNION ALL
    SELECT seq_no, 'value', if(value IS NULL, 'missing', coalesce(unit, 'malformed')) FROM parse_trade_values
)
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, column_name, kind, count(*) AS calls
FROM kinds
JOIN raw_calls USING (seq_no)
GROUP BY ALL
