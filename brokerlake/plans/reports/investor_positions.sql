-- uses: share_movements
SELECT inv_id, stock_id, count(*) AS trades, sum(if(call_status = 'sold', -shares, shares))::DOUBLE AS net_shares,
       last_price, net_shares * last_price AS market_value
FROM share_movements
JOIN (SELECT stock_id, arg_max(value, date) AS last_price FROM load_stock_spots WHERE value > 0 GROUP BY 1)
    USING (stock_id)
GROUP BY inv_id, stock_id, last_price
