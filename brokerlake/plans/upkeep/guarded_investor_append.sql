-- uses: check_email_provider, check_phone_code, dim_investor
WITH requests AS (
    SELECT DISTINCT request_id, batch_id,
           request_id IN (SELECT request_id FROM check_email_provider UNION SELECT request_id FROM check_phone_code)
               AS fails
    FROM investor_inserts
),
outcomes AS (
    SELECT request_id, batch_id,
           CASE WHEN fails THEN 'invalid'
                WHEN bool_or(fails) OVER (PARTITION BY batch_id) THEN 'rolled_back'
                ELSE 'inserted' END AS outcome
    FROM requests
)
SELECT *,
       CASE WHEN outcome = 'inserted'
            THEN coalesce((SELECT max(inv_id) FROM dim_investor), 2000)
                 + row_number() OVER (PARTITION BY outcome ORDER BY request_id) END AS inv_id
FROM outcomes
