-- uses: load_stock_spots
WITH winners AS (
    SELECT num AS stock_id, time AS date, value, correction_id
    FROM price_corrections
    QUALIFY row_number() OVER (PARTITION BY num, time ORDER BY received_at DESC, correction_id DESC) = 1
)
SELECT coalesce(spots.stockspot_id,
                coalesce((SELECT max(stockspot_id) FROM load_stock_spots), 4999)
                + row_number() OVER (PARTITION BY spots.stockspot_id IS NULL ORDER BY date, stock_id)) AS stockspot_id,
       stock_id, date, if(correction_id IS NULL, spots.value, winners.value) AS value,
       CASE WHEN spots.stockspot_id IS NULL THEN 'inserted'
            WHEN correction_id IS NOT NULL AND winners.value IS DISTINCT FROM spots.value THEN 'updated'
            ELSE 'unchanged' END AS action
FROM load_stock_spots AS spots
FULL JOIN winners USING (stock_id, date)
