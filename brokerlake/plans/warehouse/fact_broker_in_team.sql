SELECT managerid AS team_id, num AS broker_id
FROM raw_brokers
WHERE managerid IS NOT NULL
