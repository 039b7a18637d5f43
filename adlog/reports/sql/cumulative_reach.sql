-- uses: user_events
SELECT campaign_id, event_day, count(DISTINCT user_id) AS daily_users,
       count(DISTINCT user_id) FILTER (event_day = first_day) AS new_users,
       (sum(new_users) OVER (PARTITION BY campaign_id ORDER BY event_day))::BIGINT AS reach
FROM (
    SELECT *, min(event_day) OVER (PARTITION BY campaign_id, user_id) AS first_day
    FROM user_events WHERE event_type_id = 1
)
GROUP BY 1, 2
