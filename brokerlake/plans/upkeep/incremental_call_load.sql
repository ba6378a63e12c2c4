-- uses: ingest_call_files, surrogate_keys, load_stock_spots
WITH numbers AS (
    SELECT *,
           try_cast(regexp_extract(broker, '^ *([+-]?[0-9]{1,18}) *$', 1) AS BIGINT) AS broker_number,
           try_cast(regexp_extract(stock, '^ *([+-]?[0-9]{1,18}) *$', 1) AS BIGINT) AS stock_number,
           try_cast(regexp_extract(value, '^ *-?([0-9]{1,14}([.][0-9]{1,4})?)[$]? *$', 1) AS DECIMAL(26, 4)) AS amount
    FROM ingest_call_files
    WHERE error IS NULL
),
calls AS (
    SELECT *,
           coalesce(broker_number,
                    (SELECT min(num) FROM raw_brokers WHERE lower(rtrim(name, ' ')) = lower(rtrim(broker, ' '))))
               AS broker_id,
           if(stock_number IS NULL,
              (SELECT min(num) FROM raw_stocks WHERE lower(rtrim(name, ' ')) = lower(rtrim(stock, ' '))),
              nullif(stock_number, 0)) AS stock_id
    FROM numbers
)
SELECT line_id,
       coalesce((SELECT max(call_id) FROM surrogate_keys), 4000) + row_number() OVER (ORDER BY line_id) AS call_id,
       date,
       CASE WHEN calls.value IS NULL OR stock_number = 0 THEN NULL
            ELSE if(ltrim(calls.value, ' ') LIKE '-%', 'sold', 'purchased') END AS call_status,
       try_cast(if(calls.value LIKE '%$%', amount, round(amount * spots.value, 4)) AS DECIMAL(20, 4)) AS cost,
       CASE WHEN stock_number IS NULL AND stock_id IS NULL THEN stock END AS comments,
       iid AS inv_id, broker_id, stock_id
FROM calls
LEFT JOIN load_stock_spots AS spots USING (stock_id, date)
