-- uses: investor_feeds, dim_state
SELECT inv_id, curr_status, state,
       (SELECT min(state_id) FROM dim_state WHERE lower(state_name) = lower(rtrim(state, ' '))) AS state_id
FROM investor_feeds
