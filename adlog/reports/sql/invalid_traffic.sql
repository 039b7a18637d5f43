-- uses: user_events
WITH days AS (
    SELECT user_id, event_day,
           count(*) FILTER (event_type_id = 1) AS impressions, count(*) FILTER (event_type_id = 2) AS clicks,
           count(DISTINCT nullif(ip, '')) AS ips, max(ahead) AS peak_events
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id, event_day ORDER BY event_date
                                 RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS ahead
        FROM user_events
    )
    GROUP BY ALL
)
SELECT *, if(peak_events >= 10, ['burst'], []) || if(clicks >= 5 AND clicks > impressions, ['click_heavy'], [])
          || if(ips >= 5, ['many_ips'], []) AS reasons
FROM days
WHERE len(reasons) > 0
