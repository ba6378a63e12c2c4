-- uses: enrich_calls
WITH ranked AS (
    SELECT broker_id, first_day, sum(cost)::DOUBLE AS revenue,
           dense_rank() OVER (PARTITION BY first_day ORDER BY sum(cost) DESC NULLS LAST) AS d_rank_num
    FROM (SELECT *, date_trunc('month', date) AS first_day FROM enrich_calls)
    WHERE broker_id IS NOT NULL AND date IS NOT NULL
    GROUP BY 1, 2
)
SELECT ranked.broker_id, year(ranked.first_day)::INTEGER AS year, month(ranked.first_day)::INTEGER AS month,
       ranked.revenue, ranked.d_rank_num, prior.d_rank_num AS previous_rank
FROM ranked
LEFT JOIN ranked AS prior
    ON prior.broker_id = ranked.broker_id AND prior.first_day = ranked.first_day - INTERVAL 1 MONTH
