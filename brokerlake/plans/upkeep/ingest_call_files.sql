WITH lines AS (
    SELECT line_id, file_name, if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS text,
           [nullif(field, '') FOR field IN string_split(text, ',')] AS fields
    FROM call_file_lines
    WHERE text NOT IN ('', 'broker,date,stock,value,iid,month')
),
judged AS (
    SELECT line_id, file_name, try_strptime(fields[2], '%d/%m/%Y') AS moment,
           CASE WHEN len(fields) <> 6 THEN 'field_count'
                WHEN strftime(moment, '%d/%m/%Y') IS DISTINCT FROM fields[2]
                     OR NOT isfinite(moment) OR year(moment) < 1 THEN 'date'
                WHEN NOT regexp_full_match(fields[5], '[0-9]{1,18}') THEN 'iid'
                WHEN NOT regexp_full_match(fields[6], '[0-9]{1,2}') THEN 'month' END AS error,
           CASE WHEN error IS NULL THEN fields END AS good
    FROM lines
)
SELECT line_id, file_name, good[1] AS broker, strptime(good[2], '%d/%m/%Y')::DATE AS date, good[3] AS stock,
       good[4] AS value, good[5]::BIGINT AS iid, good[6]::INTEGER AS month, error
FROM judged
