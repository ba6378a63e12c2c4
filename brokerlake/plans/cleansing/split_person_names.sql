WITH people AS (
    SELECT 'raw_brokers' AS feed, num AS row_key, name FROM raw_brokers
    UNION ALL SELECT 'raw_past_investors', num, name FROM raw_past_investors
    UNION ALL SELECT 'raw_new_investors', seq_no, investor_name FROM raw_new_investors
)
SELECT feed, row_key, name,
       CASE WHEN space > 0 THEN left(trimmed, space - 1) ELSE trimmed END AS first_name,
       CASE WHEN space > 0 THEN substr(trimmed, space + 1) END AS last_name
FROM (SELECT *, rtrim(name, ' ') AS trimmed, strpos(rtrim(name, ' '), ' ') AS space FROM people)
