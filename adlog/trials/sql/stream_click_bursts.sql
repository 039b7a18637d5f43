WITH clicks AS (
    SELECT *, event_date - lag(event_date) OVER (PARTITION BY ip ORDER BY event_date) > INTERVAL 60 SECOND AS breaks
    FROM standard_store
    WHERE event_type_id = 2 AND ip <> ''
)
SELECT ip, min(event_date) AS burst_start, max(event_date) AS burst_end, count(*) AS clicks,
       count(DISTINCT advertiser_id) AS advertisers
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY ip ORDER BY event_date) AS run FROM clicks)
GROUP BY ip, run
HAVING count(*) >= 5
