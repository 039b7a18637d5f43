-- uses: user_events
SELECT campaign_id, event_day, count(*) AS impressions, count(*) FILTER (excess) AS excess_impressions,
       count(DISTINCT user_id) FILTER (excess) AS users_over_cap
FROM (
    SELECT *, lag(event_date, 3) OVER (PARTITION BY user_id, campaign_id ORDER BY event_date)
              > event_date - INTERVAL 24 HOUR AS excess
    FROM user_events WHERE event_type_id = 1
)
GROUP BY ALL
