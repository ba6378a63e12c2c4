-- uses: investor_contacts
WITH pairs AS (
    SELECT new.inv_id, past.inv_id AS past_inv_id, if(count(*) = 2, 'both', min(kind)) AS matched_on
    FROM investor_contacts AS new
    JOIN investor_contacts AS past USING (kind, contact)
    WHERE new.curr_status = 'new' AND past.curr_status = 'past'
    GROUP BY 1, 2
)
SELECT * FROM pairs QUALIFY past_inv_id = min(past_inv_id) OVER (PARTITION BY inv_id)
