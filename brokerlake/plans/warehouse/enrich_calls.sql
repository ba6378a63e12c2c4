-- uses: dim_call, fact_call, dim_broker, fact_broker_in_team, dim_stock, dim_investor
SELECT call_id, date, call_status, cost, inv_id, broker_id, stock_id,
       dim_broker.first_name AS broker_first_name, dim_broker.last_name AS broker_last_name, team_id,
       stock_name, stock_type, spots.value AS price, s_to_d, e_to_d, curr_status, annual_salary, state_name, cur
FROM dim_call
JOIN fact_call USING (call_id)
LEFT JOIN dim_broker USING (broker_id)
LEFT JOIN fact_broker_in_team USING (broker_id)
LEFT JOIN dim_stock USING (stock_id)
LEFT JOIN load_stock_spots AS spots USING (stock_id, date)
LEFT JOIN raw_exchange_rates USING (date)
LEFT JOIN dim_investor USING (inv_id)
LEFT JOIN dim_state USING (state_id)
