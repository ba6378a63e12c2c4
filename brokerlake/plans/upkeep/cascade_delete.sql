-- uses: dim_sales_team, dim_broker, fact_call
WITH teams AS (
    SELECT team_id, if(team_id IN (SELECT team_id FROM delete_requests), 'deleted', 'kept') AS outcome
    FROM dim_sales_team
),
brokers AS (
    SELECT broker_id,
           if(broker_id IN (SELECT broker_id FROM delete_requests),
              if(broker_id IN (SELECT broker_id FROM fact_call), 'blocked', 'deleted'),
              'kept') AS outcome
    FROM dim_broker
)
SELECT 'dim_sales_team' AS table_name, team_id, NULL::BIGINT AS broker_id, outcome FROM teams
UNION ALL
SELECT 'dim_broker', NULL, broker_id, outcome FROM brokers
UNION ALL
SELECT 'fact_broker_in_team', team_id, broker_id, if('deleted' IN (teams.outcome, brokers.outcome), 'deleted', 'kept')
FROM fact_broker_in_team
JOIN teams USING (team_id)
JOIN brokers USING (broker_id)
