-- uses: fact_broker_in_team
SELECT DISTINCT team_id
FROM fact_broker_in_team
