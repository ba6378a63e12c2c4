-- uses: enrich_calls
WITH trades AS (
    SELECT inv_id, date, date_trunc('month', min(date) OVER (PARTITION BY inv_id))::DATE AS cohort
    FROM enrich_calls
    WHERE inv_id IS NOT NULL AND date IS NOT NULL AND call_status IS NOT NULL
)
SELECT cohort, date_diff('month', cohort, date)::INTEGER AS months_since, count(DISTINCT inv_id) AS investors,
       count(*) AS trades, count(DISTINCT inv_id) / min(members) AS retention
FROM trades
JOIN (SELECT cohort, count(DISTINCT inv_id) AS members FROM trades GROUP BY ALL) USING (cohort)
GROUP BY ALL
