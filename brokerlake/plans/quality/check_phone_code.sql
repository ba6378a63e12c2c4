-- uses: dim_state
WITH requests AS (
    SELECT DISTINCT request_id, phone,
           (SELECT min(state_id) FROM dim_state WHERE lower(state_name) = lower(rtrim(state, ' '))) AS state_id,
           try_cast(regexp_extract(phone, '^ *[+]?([0-9]{1,18}) *-', 1) AS BIGINT) AS dialled
    FROM investor_inserts
),
codes AS (
    SELECT state_id, try_cast(phone_code AS BIGINT) AS code
    FROM dim_state
    WHERE regexp_full_match(phone_code, ' *[+]?[0-9]{1,18} *')
)
SELECT request_id, state_id, phone,
       CASE WHEN state_id IS NULL THEN 'unknown_country'
            WHEN phone IS NULL THEN NULL
            WHEN dialled IS NULL THEN 'no_code'
            WHEN dialled IS DISTINCT FROM code THEN 'wrong_code' END AS reason
FROM requests
LEFT JOIN codes USING (state_id)
WHERE reason IS NOT NULL
