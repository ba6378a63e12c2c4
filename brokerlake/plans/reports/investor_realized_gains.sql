-- uses: share_movements
-- Each trade covers a stretch of its side's shares; a sale is matched with the purchases whose stretches overlap it.
WITH lots AS (
    SELECT *, sum(shares) OVER (PARTITION BY inv_id, stock_id, call_status ORDER BY date, call_id) AS through
    FROM share_movements
),
matches AS (
    SELECT inv_id, stock_id, sale.price - purchase.price AS margin,
           least(sale.through, purchase.through)
               - greatest(sale.through - sale.shares, purchase.through - purchase.shares) AS overlap
    FROM lots AS sale
    JOIN lots AS purchase USING (inv_id, stock_id)
    WHERE sale.call_status = 'sold' AND purchase.call_status = 'purchased' AND overlap >= 0
)
SELECT inv_id, stock_id, sum(overlap)::DOUBLE AS matched_shares, sum(overlap * margin)::DOUBLE AS realized_gain
FROM matches
GROUP BY ALL
