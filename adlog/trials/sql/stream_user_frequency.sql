SELECT lower(user_id) AS user_id, campaign_id,
       count(*) FILTER (event_type_id = 1) AS impressions, count(*) FILTER (event_type_id = 2) AS clicks,
       min(event_date) AS first_seen, max(event_date) AS last_seen,
       last(site_id ORDER BY event_date, site_id) AS last_site_id
FROM standard_store
WHERE event_type_id IN (1, 2) AND user_id <> ''
GROUP BY 1, 2
