SELECT 8999 + row_number() OVER (ORDER BY date) AS exrate_id, date, s_to_d, e_to_d
FROM raw_exchange_rates
