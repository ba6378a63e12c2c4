-- uses: approved_email_providers
WITH requests AS (
    SELECT DISTINCT request_id, email,
           nullif(lower(rtrim(regexp_extract(email, '@([^.@]*)[.]', 1), ' ')), '') AS provider
    FROM investor_inserts
    WHERE email IS NOT NULL
)
SELECT *, if(provider IS NULL, 'malformed', 'not_approved') AS reason
FROM requests
ANTI JOIN approved_email_providers USING (provider)
