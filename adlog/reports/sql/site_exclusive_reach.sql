-- uses: user_events
SELECT campaign_id, site_id, count(*) AS reach, count(*) FILTER (sites = 1) AS exclusive_users,
       exclusive_users / max(campaign_users) AS lost_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY campaign_id, user_id) AS sites,
           count(DISTINCT user_id) OVER (PARTITION BY campaign_id) AS campaign_users
    FROM (SELECT DISTINCT campaign_id, site_id, user_id FROM user_events WHERE event_type_id = 1)
)
GROUP BY 1, 2
