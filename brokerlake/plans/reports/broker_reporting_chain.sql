-- uses: broker_superiors
WITH heads AS (
    SELECT num FROM raw_brokers
    WHERE managerid IS NULL OR managerid = num OR managerid NOT IN (SELECT num FROM raw_brokers)
)
SELECT broker_id, max(num) AS head_id, CASE WHEN head_id IS NOT NULL THEN count(*) - 1 END AS depth,
       head_id IS NULL AS looped
FROM broker_superiors
LEFT JOIN heads ON num = superior_id
GROUP BY 1
