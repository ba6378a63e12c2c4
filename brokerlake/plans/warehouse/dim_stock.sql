SELECT num AS stock_id, name AS stock_name, type AS stock_type
FROM raw_stocks
