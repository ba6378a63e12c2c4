WITH earliest AS (
    SELECT rtrim(state, ' ') AS state_name, rtrim(cur, ' ') AS cur
    FROM raw_past_investors
    QUALIFY num = min(num) OVER (PARTITION BY lower(rtrim(state, ' ')), lower(rtrim(cur, ' ')))
),
-- International dialling codes of the countries that the firm serves.
codes (country, code) AS (
    VALUES ('Israel', '972'), ('France', '33'), ('Spain', '34'), ('Germany', '49'), ('Greece', '30'), ('USA', '1'),
           ('England', '44')
)
SELECT row_number() OVER (ORDER BY lower(state_name) NULLS LAST, lower(cur) NULLS LAST) AS state_id,
       state_name, cur, coalesce(code, state_name) AS phone_code
FROM earliest
LEFT JOIN codes ON lower(country) = lower(state_name)
