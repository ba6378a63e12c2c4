-- uses: investor_feeds
SELECT inv_id, email, nullif(lower(rtrim(regexp_extract(email, '@([^.@]*)[.]', 1), ' ')), '') AS provider
FROM investor_feeds
