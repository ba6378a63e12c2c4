-- uses: enrich_calls
SELECT date, team_id, sum(cost)::DOUBLE AS revenue, sum(cost) / sum(sum(cost)) OVER (PARTITION BY date) AS day_share,
       dense_rank() OVER (PARTITION BY date ORDER BY sum(cost) DESC) AS d_rank_num
FROM enrich_calls
WHERE team_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
HAVING sum(cost) > 0
QUALIFY d_rank_num <= 3
