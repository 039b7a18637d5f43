SELECT campaign_id, date_trunc('hour', event_date) AS hour_start,
       count(*) FILTER (event_type_id = 1) AS impressions, count(*) FILTER (event_type_id = 2) AS clicks
FROM standard_store
WHERE event_type_id IN (1, 2)
GROUP BY ALL
