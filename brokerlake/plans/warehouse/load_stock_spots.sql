SELECT 4999 + row_number() OVER (ORDER BY time, num) AS stockspot_id, num AS stock_id, time AS date, value
FROM (SELECT DISTINCT * FROM raw_stock_spots)
