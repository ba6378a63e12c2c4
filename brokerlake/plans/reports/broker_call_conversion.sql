-- uses: enrich_calls
SELECT broker_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*) AS calls,
       count(*) FILTER (call_status = 'purchased') AS purchased, count(*) FILTER (call_status = 'sold') AS sold,
       count(call_status) / count(*) AS conversion_rate, count(DISTINCT inv_id) AS investors_called,
       count(DISTINCT inv_id) FILTER (call_status IS NOT NULL) AS investors_won
FROM enrich_calls
WHERE broker_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
