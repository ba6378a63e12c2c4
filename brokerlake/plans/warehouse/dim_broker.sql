-- uses: split_person_names
SELECT num AS broker_id, first_name, last_name, bdate
FROM raw_brokers
JOIN split_person_names ON feed = 'raw_brokers' AND row_key = num
