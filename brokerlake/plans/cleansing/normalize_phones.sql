-- uses: resolve_investor_state
SELECT inv_id, curr_status, state_id, raw_phone,
       CASE WHEN curr_status = 'past' OR state_id IS NULL THEN raw_phone
            WHEN lower(state_name) = 'israel' THEN concat(phone_code, '-', raw_phone[2:3], raw_phone[5:])
            ELSE concat(phone_code, '-', raw_phone) END AS phone
FROM investor_feeds
JOIN resolve_investor_state USING (inv_id, curr_status)
LEFT JOIN dim_state USING (state_id)
