-- uses: investor_contacts
WITH RECURSIVE links AS (
    SELECT one.inv_id AS origin, other.inv_id AS target
    FROM investor_contacts AS one
    JOIN investor_contacts AS other USING (kind, contact)
),
reach (inv_id, reached) AS (
    SELECT inv_id, inv_id FROM dim_investor
    UNION
    SELECT inv_id, target FROM reach JOIN links ON origin = reached
)
SELECT inv_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY ALL
