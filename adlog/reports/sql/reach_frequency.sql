-- uses: user_events
SELECT campaign_id, least(seen, 10)::INT AS frequency, count(*) AS users, sum(seen)::BIGINT AS impressions,
       (sum(users) OVER (PARTITION BY campaign_id ORDER BY frequency DESC))::BIGINT AS users_at_least
FROM (SELECT campaign_id, user_id, count(*) AS seen FROM user_events WHERE event_type_id = 1 GROUP BY ALL)
GROUP BY 1, 2
