-- uses: dim_call, fact_call, fact_broker_in_team
WITH notes AS (
    SELECT team_id, lower(trim(comments, ' ')) AS note, count(*) AS calls
    FROM dim_call
    JOIN fact_call USING (call_id)
    JOIN fact_broker_in_team USING (broker_id)
    WHERE call_status IS NULL AND note <> ''
    GROUP BY ALL
)
SELECT team_id, (row_number() OVER (PARTITION BY team_id ORDER BY calls DESC, note))::INTEGER AS place, note, calls
FROM notes
QUALIFY place <= 5
