-- uses: broker_superiors, enrich_calls
SELECT superior_id AS manager_id, count(DISTINCT broker_id) AS headcount,
       coalesce(sum(cost) FILTER (broker_id = superior_id), 0)::DOUBLE AS own_revenue,
       coalesce(sum(cost), 0)::DOUBLE AS total_revenue
FROM broker_superiors
LEFT JOIN enrich_calls USING (broker_id)
WHERE superior_id IN (SELECT managerid FROM raw_brokers)
GROUP BY 1
