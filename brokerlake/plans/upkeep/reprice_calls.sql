-- uses: surrogate_keys, price_trades, merge_price_corrections
SELECT call_id, date, stock_id, cost AS old_cost,
       try_cast(round(amount::DECIMAL(26, 4) * corrected.value, 4) AS DECIMAL(20, 4)) AS new_cost
FROM raw_calls
JOIN surrogate_keys USING (seq_no)
JOIN price_trades USING (seq_no)
LEFT JOIN merge_price_corrections AS corrected USING (stock_id, date)
WHERE unit = 'shares' AND new_cost IS DISTINCT FROM old_cost
