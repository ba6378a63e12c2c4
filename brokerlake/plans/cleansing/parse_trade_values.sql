SELECT seq_no, value,
       CASE WHEN well_formed THEN if(bare LIKE '%$', 'dollars', 'shares') END AS unit,
       CASE WHEN well_formed THEN abs(try_cast(rtrim(bare, '$') AS DECIMAL(18, 4))) END AS amount
FROM (
    SELECT *, trim(value, ' ') AS bare, regexp_full_match(bare, '-?[0-9]{1,14}([.][0-9]{1,4})?[$]?') AS well_formed
    FROM raw_calls
)
