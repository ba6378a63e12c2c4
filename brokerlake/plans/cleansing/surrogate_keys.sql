SELECT seq_no, 4000 + row_number() OVER (ORDER BY seq_no) AS call_id
FROM raw_calls
