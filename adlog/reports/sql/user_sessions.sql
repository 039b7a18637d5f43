-- uses: user_events
WITH marked AS (
    SELECT *, event_date - lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date)
              > INTERVAL 1800 SECOND AS breaks
    FROM user_events
)
SELECT user_id, min(event_date) AS session_start, max(event_date) AS session_end, count(*) AS events,
       count(*) FILTER (event_type_id = 2) AS clicks, count(DISTINCT site_id) AS sites,
       first(site_id ORDER BY event_date, site_id) AS entry_site_id
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY user_id ORDER BY event_date) AS run FROM marked)
GROUP BY user_id, run
