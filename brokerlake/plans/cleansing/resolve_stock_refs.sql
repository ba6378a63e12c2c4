SELECT seq_no, stock,
       CASE WHEN regexp_full_match(stock, ' *[+-]?[0-9]{1,18} *') THEN nullif(try_cast(stock AS BIGINT), 0)
            ELSE (SELECT min(num) FROM raw_stocks WHERE lower(rtrim(name, ' ')) = lower(rtrim(stock, ' ')))
       END AS stock_id
FROM raw_calls
