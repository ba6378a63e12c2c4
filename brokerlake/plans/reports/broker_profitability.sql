-- uses: exact_call_fees, exact_pay_groups
WITH brokers AS (
    SELECT broker_id, team_id, coalesce(calls, 0) AS calls, coalesce(fees, 0) AS fees, coalesce(salary, 0) AS salary
    FROM dim_broker
    LEFT JOIN fact_broker_in_team USING (broker_id)
    LEFT JOIN (SELECT broker_id, count(*) AS calls, sum(fee) AS fees FROM exact_call_fees GROUP BY 1) USING (broker_id)
    LEFT JOIN (SELECT broker_id, sum(salary) AS salary FROM exact_pay_groups GROUP BY 1) USING (broker_id)
)
SELECT broker_id, team_id, calls, fees::DOUBLE AS fee_revenue, salary::DOUBLE AS pay, (fees - salary)::DOUBLE AS profit,
       (sum(fees - salary) FILTER (team_id IS NOT NULL) OVER (PARTITION BY team_id))::DOUBLE AS team_profit
FROM brokers
