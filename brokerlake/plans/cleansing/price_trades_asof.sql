-- uses: price_trades
WITH trades AS (
    SELECT seq_no, stock_id, date, amount FROM price_trades JOIN raw_calls USING (seq_no) WHERE unit = 'shares'
)
SELECT seq_no, trades.stock_id, trades.date, spots.date AS price_date, spots.value AS price,
       try_cast(round(amount::DECIMAL(26, 4) * spots.value, 4) AS DECIMAL(20, 4)) AS cost
FROM trades
ASOF LEFT JOIN (SELECT * FROM load_stock_spots WHERE value > 0) AS spots
    ON trades.stock_id = spots.stock_id AND trades.date >= spots.date
