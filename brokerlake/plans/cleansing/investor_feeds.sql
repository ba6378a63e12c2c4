SELECT 'raw_past_investors' AS feed, num AS row_key, num AS inv_id, 'past' AS curr_status,
       email, state, phone AS raw_phone, annual_salary
FROM raw_past_investors
UNION ALL
SELECT 'raw_new_investors', seq_no,
       coalesce((SELECT max(num) FROM raw_past_investors), 2000) + row_number() OVER (ORDER BY seq_no), 'new',
       email, CASE WHEN lower(rtrim(state, ' ')) = 'israeli' THEN 'Israel' ELSE state END, phone, income
FROM raw_new_investors
