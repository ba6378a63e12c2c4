-- uses: extract_email_providers
SELECT provider FROM extract_email_providers JOIN raw_past_investors ON inv_id = num WHERE provider IS NOT NULL
UNION
SELECT 'grazi'
