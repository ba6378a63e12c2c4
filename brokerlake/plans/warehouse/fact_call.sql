-- uses: surrogate_keys, resolve_broker_refs, resolve_stock_refs
SELECT call_id, iid AS inv_id, broker_id, stock_id
FROM raw_calls
JOIN surrogate_keys USING (seq_no)
JOIN resolve_broker_refs USING (seq_no)
JOIN resolve_stock_refs USING (seq_no)
