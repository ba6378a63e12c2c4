-- uses: surrogate_keys, classify_call_status, price_trades, extract_call_comments
SELECT call_id, date, call_status, cost, comments
FROM raw_calls
JOIN surrogate_keys USING (seq_no)
JOIN classify_call_status USING (seq_no)
JOIN price_trades USING (seq_no)
JOIN extract_call_comments USING (seq_no)
