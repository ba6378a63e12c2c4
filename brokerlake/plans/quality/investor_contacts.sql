-- uses: dim_investor
SELECT inv_id, curr_status, 'email' AS kind, lower(replace(email, ' ', '')) AS contact
FROM dim_investor
WHERE email LIKE '%@%'
UNION ALL
SELECT inv_id, curr_status, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS digits
FROM dim_investor
WHERE length(digits) >= 7
