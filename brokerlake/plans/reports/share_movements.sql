-- uses: calls_in_shares
SELECT inv_id, stock_id, call_id, date, call_status, price, micro_shares::DECIMAL(25, 0) * 0.000001 AS shares
FROM calls_in_shares
WHERE inv_id IS NOT NULL AND call_status IS NOT NULL AND cost IS NOT NULL AND price > 0
