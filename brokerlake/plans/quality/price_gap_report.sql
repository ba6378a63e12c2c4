-- uses: price_trades
WITH gaps AS (
    SELECT stock_id, date + 1 AS gap_start, lead(date) OVER (PARTITION BY stock_id ORDER BY date) - 1 AS gap_end
    FROM load_stock_spots
    WHERE value > 0
    QUALIFY gap_end >= gap_start
)
SELECT *, (gap_end - gap_start + 1)::BIGINT AS days,
       (SELECT count(*)
        FROM price_trades JOIN raw_calls USING (seq_no)
        WHERE unit = 'shares' AND price_trades.stock_id = gaps.stock_id AND date BETWEEN gap_start AND gap_end
       ) AS share_calls
FROM gaps
