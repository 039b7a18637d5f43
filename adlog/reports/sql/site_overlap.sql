-- uses: user_events
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY advertiser_id, site_id) AS users
    FROM (SELECT DISTINCT advertiser_id, site_id, user_id FROM user_events WHERE event_type_id = 1)
)
SELECT advertiser_id, a.site_id AS site_a, b.site_id AS site_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audiences a JOIN audiences b USING (advertiser_id, user_id)
WHERE a.site_id < b.site_id
GROUP BY 1, 2, 3, 4, 5
