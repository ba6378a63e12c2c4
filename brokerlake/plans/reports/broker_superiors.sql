-- Every broker with themselves and with each listed broker above them.
WITH RECURSIVE above (broker_id, superior_id) AS (
    SELECT num, num FROM raw_brokers
    UNION
    SELECT broker_id, managerid
    FROM above
    JOIN raw_brokers ON num = superior_id
    WHERE managerid IN (SELECT num FROM raw_brokers)
)
SELECT * FROM above
