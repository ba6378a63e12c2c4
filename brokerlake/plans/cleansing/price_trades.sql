-- uses: parse_trade_values, resolve_stock_refs, load_stock_spots
SELECT seq_no, stock_id, unit, amount, spots.value AS price,
       try_cast(if(unit = 'dollars', amount, round(amount::DECIMAL(26, 4) * spots.value, 4)) AS DECIMAL(20, 4)) AS cost
FROM raw_calls
JOIN parse_trade_values USING (seq_no)
JOIN resolve_stock_refs USING (seq_no)
LEFT JOIN load_stock_spots AS spots USING (stock_id, date)
