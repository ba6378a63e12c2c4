SELECT seq_no, broker,
       CASE WHEN regexp_full_match(broker, ' *[+-]?[0-9]{1,18} *') THEN try_cast(broker AS BIGINT)
            ELSE (SELECT min(num) FROM raw_brokers WHERE lower(rtrim(name, ' ')) = lower(rtrim(broker, ' ')))
       END AS broker_id
FROM raw_calls
