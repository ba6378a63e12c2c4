SELECT seq_no, stock, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN regexp_full_match(stock, ' *[+-]?[0-9]{1,18} *') AND try_cast(stock AS BIGINT) = 0 THEN NULL
            WHEN ltrim(value, ' ') LIKE '-%' THEN 'sold'
            ELSE 'purchased' END AS call_status
FROM raw_calls
